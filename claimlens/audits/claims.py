"""Audits of staged claims for validity, booking errors and duplicate charges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.functions.exact import to_cents, round_half_up
from claimlens.functions.text import names_where
from claimlens.operators.joins import attach, join_facts, lookup_dimension
from claimlens.operators.sizing import prepare_for_reuse

EVIDENCE_COLUMNS = (
    "on_time",
    "dock_delay_hours",
    "delivered_in_full",
    "asn_submitted",
    "label_compliant",
    "fill_rate",
)

# Columns that must match between a claim and its shipment.
INHERITED_COLUMNS = (
    "retailer_id",
    "warehouse_id",
    "sku_id",
    "carrier_id",
    "invoice_amount",
    "fiscal_quarter",
    "fiscal_month",
)

CHARGE_KEYS = ["shipment_id", "reason_code", "deduction_amount"]


def audit_claim_validity(
    claims: DataFrame,
    shipments: DataFrame,
    congestion_hours: float = rules.CONGESTION_HOURS,
) -> DataFrame:
    """Validate each claim against each matching shipment record and compare with ``is_valid``."""
    claim_columns = [
        "deduction_id",
        "shipment_id",
        "reason_code",
        "deduction_amount",
        "is_valid",
    ]
    evidence = shipments.select("shipment_id", *EVIDENCE_COLUMNS)
    return (
        join_facts(claims.select(*claim_columns), evidence, ["shipment_id"])
        .select(
            *claim_columns,
            rules.evidence_valid(congestion_hours).alias("evidence_valid"),
        )
        .withColumn("agrees", F.expr("evidence_valid = is_valid"))
    )


def claim_validity_prior(
    claims: DataFrame, retailers: DataFrame, reason_codes: DataFrame
) -> DataFrame:
    """Estimate a heuristic validity probability for claims that delivery records cannot verify.

    The prior is the reason's typical valid rate divided by the retailer's aggressiveness
    multiplier, capped at 1.
    """
    unverifiable_reasons = reason_codes.withColumnRenamed("code", "reason_code").filter(
        f"NOT {rules.has_reason(list(rules.evidence_conditions()))}"
    )
    multipliers = retailers.withColumn("multiplier", rules.aggressiveness_multiplier())
    enriched_claims = lookup_dimension(
        claims, unverifiable_reasons, "reason_code", "typically_valid"
    )
    return lookup_dimension(
        enriched_claims, multipliers, "retailer_id", "multiplier"
    ).selectExpr(
        "deduction_id",
        "retailer_id",
        "reason_code",
        "if(typically_valid > multiplier, 1, typically_valid / multiplier) AS valid_probability",
    )


def attribute_to_shipment(claims: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return claims that differ from their shipment, with the shipment's values as corrections."""
    claim_values = claims.selectExpr(
        "deduction_id",
        "shipment_id",
        *(f"{name} AS claimed_{name}" for name in INHERITED_COLUMNS),
    )
    shipment_values = shipments.select("shipment_id", *INHERITED_COLUMNS)
    changed_columns = names_where(
        {name: f"{name} IS DISTINCT FROM claimed_{name}" for name in INHERITED_COLUMNS}
    )
    return (
        join_facts(claim_values, shipment_values, ["shipment_id"], "inner")
        .select(
            "deduction_id",
            "shipment_id",
            *INHERITED_COLUMNS,
            changed_columns.alias("changed_columns"),
        )
        .filter("isnotnull(changed_columns)")
    )


def claim_financials(claims: DataFrame) -> DataFrame:
    """Return claims whose booked net loss or invoice share differs from the recomputed value."""
    # Divide whole cents so that floating-point error cannot create a false rounding tie.
    invoice_share = F.round(
        F.try_divide(to_cents("deduction_amount"), to_cents("invoice_amount")), 4
    )
    return claims.select(
        "deduction_id",
        "deduction_amount",
        "net_loss",
        round_half_up("deduction_amount - recovered_amount", 2).alias(
            "derived_net_loss"
        ),
        "deduction_pct",
        invoice_share.alias("derived_pct"),
    ).filter(
        rules.contradicts("derived_net_loss", "net_loss")
        | rules.contradicts("derived_pct", "deduction_pct")
    )


def double_billed_claims(claims: DataFrame, shipments: DataFrame) -> DataFrame:
    """Find claims that duplicate a charge: the same amount and reason on the same known shipment.

    The earliest claim is the original. A row resent with the same id is not double billing.
    Duplicate charges are rare, so they are identified first and then joined back to their claims.
    """
    charges = claims.select(*CHARGE_KEYS, "deduction_id", "deduction_date").dropna(
        subset=CHARGE_KEYS
    )
    duplicate_charges = (
        charges.groupBy(*CHARGE_KEYS)
        .agg(
            F.expr(
                "min(struct(isnull(deduction_date), deduction_date, deduction_id)) AS original"
            ),
            F.expr("min(deduction_id) < max(deduction_id) AS several_ids"),
        )
        .filter("several_ids")
        .selectExpr(
            *CHARGE_KEYS,
            "original.deduction_id AS original_id",
            "original.deduction_date AS first_day",
        )
    )
    shipment_ids = shipments.select("shipment_id").distinct()
    matched_duplicates = prepare_for_reuse(
        attach(
            prepare_for_reuse(duplicate_charges), shipment_ids, ["shipment_id"], "inner"
        )
    )
    return (
        attach(charges, matched_duplicates, CHARGE_KEYS, "inner")
        .filter("deduction_id != original_id")
        .groupBy(*CHARGE_KEYS, "deduction_id", "original_id")
        .agg(F.expr("min(datediff(deduction_date, first_day)) AS days_after"))
    )


def audit_sample(claims: DataFrame, size: int = 25, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` invalid claim ids per retailer, with sampling weights.

    Ids are ranked by a seeded hash, so the sample is deterministic and unaffected by duplicate
    rows. Each task forwards only its top ``size`` ids per retailer.
    """
    invalid_ids = (
        claims.filter("NOT is_valid").select("retailer_id", "deduction_id").distinct()
    )
    sample_window = Window.partitionBy("retailer_id").orderBy(
        F.xxhash64(F.lit(seed), "retailer_id", "deduction_id"), "deduction_id"
    )
    sampled_ids = invalid_ids.withColumn(
        "draw_no", F.row_number().over(sample_window)
    ).filter(F.col("draw_no") <= size)
    strata = invalid_ids.groupBy(F.col("retailer_id").alias("stratum")).agg(
        F.count("*").alias("population"),
        F.least(F.count("*"), F.lit(size)).cast("int").alias("sample_size"),
    )
    return sampled_ids.join(strata, F.expr("retailer_id <=> stratum")).selectExpr(
        "retailer_id",
        "draw_no",
        "deduction_id",
        "population",
        "sample_size",
        "population / sample_size AS weight",
    )
