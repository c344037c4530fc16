"""Analyze delivery failures and reconcile them with claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.functions.exact import count_where, money_sum
from claimlens.functions.scores import sample_stddev
from claimlens.models.pairing import weighted_by_shipment, with_claim_totals
from claimlens.operators.joins import lookup_dimension

IS_OTIF = rules.has_reason(rules.OTIF_REASONS)

# Maps each failure type to its shipment flag (false on failure) and matching claim reason codes.
FAILURE_TYPES = {
    "late": ("on_time", ["OTIF-LATE"]),
    "short": ("delivered_in_full", ["OTIF-INFULL", "SHORT-SHIP"]),
    "no_asn": ("asn_submitted", ["ASN-MISSING"]),
    "label": ("label_compliant", ["LABEL-NONCOMP"]),
}


def warehouse_otif_correlation(shipments: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute the correlation between OTIF penalties and late or short deliveries per warehouse.

    A low coefficient means that penalties are charged regardless of delivery performance.
    """
    shipment_penalties = with_claim_totals(
        shipments,
        claims.filter(IS_OTIF),
        money_sum("deduction_amount").alias("penalty"),
    ).selectExpr(
        "warehouse_id",
        "int((on_time AND delivered_in_full) IS FALSE) AS failure",
        "zeroifnull(penalty) AS penalty",
    )
    # Spark's corr fails in ANSI mode when either column is constant.
    correlation = F.try_divide(
        F.covar_samp("failure", "penalty"),
        sample_stddev("failure") * sample_stddev("penalty"),
    )
    return shipment_penalties.groupBy("warehouse_id").agg(
        F.count("*").alias("shipments"),
        F.sum("failure").alias("failed_shipments"),
        money_sum("penalty").alias("otif_amount"),
        correlation.alias("correlation"),
    )


def short_ship_by_warehouse(shipments: DataFrame, claims: DataFrame) -> DataFrame:
    """Compare shortage claims with cases not loaded or lost in transit, per warehouse and quarter.

    A claim is unsupported if the retailer received at least as many cases as it ordered.
    """
    shipments_with_claims = with_claim_totals(
        shipments,
        claims.filter("reason_code = 'SHORT-SHIP'"),
        F.count("*").alias("claims"),
        money_sum("deduction_amount").alias("amount"),
    )
    return shipments_with_claims.groupBy("warehouse_id", "fiscal_quarter").agg(
        F.count("*").alias("shipments"),
        F.expr(
            "sum(greatest(bigint(cases_ordered) - cases_shipped, 0)) AS cases_not_loaded"
        ),
        F.expr(
            "sum(greatest(bigint(cases_shipped) - cases_received, 0)) AS cases_lost"
        ),
        F.expr("zeroifnull(sum(claims)) AS claims"),
        money_sum("amount").alias("claimed_amount"),
        F.expr(
            "zeroifnull(sum(claims) FILTER (WHERE shortage_cases <= 0)) AS unsupported_claims"
        ),
        money_sum("amount", where="shortage_cases <= 0").alias("unsupported_amount"),
    )


def otif_claim_causes(
    claims: DataFrame,
    shipments: DataFrame,
    congestion_hours: float = rules.CONGESTION_HOURS,
) -> DataFrame:
    """Aggregate OTIF penalties by retailer, reason and the shipment's first matching cause."""
    cause = (
        F.when(F.expr(rules.dock_congested(congestion_hours)), "dock_congestion")
        .when(F.expr("NOT on_time"), "carrier_failure")
        .when(F.expr("NOT delivered_in_full"), "warehouse_error")
        .otherwise("no_fault_found")
    )
    classified_claims = weighted_by_shipment(
        claims.filter(IS_OTIF),
        shipments,
        by=[cause.alias("cause")],
        totals=[
            F.sum("dock_delay_hours").alias("hours"),
            F.count("dock_delay_hours").alias("waits"),
        ],
    ).fillna("no_shipment", ["cause"])
    return classified_claims.groupBy("retailer_id", "reason_code", "cause").agg(
        F.sum("weight").alias("claims"),
        money_sum("deduction_amount", times="weight").alias("gross_amount"),
        money_sum("deduction_amount", where="NOT is_valid", times="weight").alias(
            "invalid_amount"
        ),
        F.expr("try_divide(sum(hours), sum(waits)) AS avg_dock_delay_hrs"),
    )


def carrier_scorecard(
    shipments: DataFrame, claims: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Report actual and advertised on-time rates and late penalties per carrier and quarter."""
    shipment_penalties = with_claim_totals(
        shipments,
        claims.filter("reason_code = 'OTIF-LATE'"),
        money_sum("deduction_amount").alias("penalty"),
    )
    metrics = {
        "shipments": F.count("*"),
        "late_shipments": count_where("NOT on_time"),
        "actual_rate": F.expr("avg(int(on_time))"),
        "avg_minutes_late": F.expr("avg(minutes_late) FILTER (WHERE NOT on_time)"),
        "late_penalty_amount": money_sum("penalty", where="NOT on_time"),
    }
    quarterly_metrics = shipment_penalties.groupBy("carrier_id", "fiscal_quarter").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return lookup_dimension(
        quarterly_metrics,
        carriers,
        "carrier_id",
        "carrier_name",
        "on_time_rate AS advertised_rate",
    ).select(
        "carrier_id", "fiscal_quarter", "carrier_name", "advertised_rate", *metrics
    )


def unclaimed_failures(shipments: DataFrame, claims: DataFrame) -> DataFrame:
    """Count delivery failures with no matching claim and sum the invoice amounts at risk."""
    has_failure_reason = rules.has_reason(
        [code for _, codes in FAILURE_TYPES.values() for code in codes]
    )
    failed_shipments = shipments.filter(
        " OR ".join(f"NOT {flag}" for flag, _ in FAILURE_TYPES.values())
    )
    claimed_flags = [
        F.expr(f"bool_or({rules.has_reason(codes)}) AS claimed_{name}")
        for name, (_, codes) in FAILURE_TYPES.items()
    ]
    failure_structs = [
        F.expr(
            f"struct('{name}' AS failure, {flag} AS fine, claimed_{name} IS NOT TRUE AS open)"
        )
        for name, (flag, _) in FAILURE_TYPES.items()
    ]
    return (
        with_claim_totals(
            failed_shipments, claims.filter(has_failure_reason), *claimed_flags
        )
        .select(
            "retailer_id",
            "fiscal_quarter",
            "invoice_amount",
            F.inline(F.array(*failure_structs)),
        )
        .filter("NOT fine")
        .groupBy("retailer_id", "fiscal_quarter", "failure")
        .agg(
            F.count("*").alias("failed_shipments"),
            count_where("open").alias("unclaimed_shipments"),
            money_sum("invoice_amount", where="open").alias("unclaimed_invoiced"),
        )
    )
