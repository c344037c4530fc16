"""Revenue leakage by root cause, product and shipment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.functions.exact import money_sum, percent, round_half_up
from claimlens.models.pairing import weighted_by_shipment, with_claim_totals
from claimlens.operators.joins import lookup_dimension
from claimlens.operators.stacking import union_by_name
from claimlens.sources.storage import checkpoint


def root_cause_breakdown(claims: DataFrame, shipments: DataFrame) -> DataFrame:
    """Aggregate enriched claims by quarter, root cause and responsible party."""
    is_congested = F.expr(f"({rules.dock_congested()}) IS TRUE AS congested")
    party = (
        F.when(rules.retailer_caused("congested"), "retailer")
        .when(rules.supplier_caused(), "supplier")
        .otherwise("unassigned")
    )
    cause_totals = (
        weighted_by_shipment(claims, shipments, by=[is_congested])
        .withColumns({"root_cause_bucket": rules.root_cause_bucket(), "party": party})
        .groupBy("fiscal_quarter", "root_cause_bucket", "party")
        .agg(
            F.sum("weight").alias("claims"),
            money_sum("deduction_amount", times="weight").alias("gross_amount"),
            money_sum("recovered_amount", times="weight").alias("recovered_amount"),
            money_sum("net_loss", times="weight").alias("net_loss"),
        )
    )
    return (
        cause_totals.withColumn(
            "total", F.sum("gross_amount").over(Window.partitionBy("fiscal_quarter"))
        )
        .withColumn("quarter_share_pct", percent("gross_amount", "total"))
        .drop("total")
    )


def product_leakage_rollup(
    shipments: DataFrame, claims: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up revenue and deductions by product, brand and category, with a grand total."""
    shipment_totals = shipments.groupBy("sku_id").agg(
        F.count("*").alias("shipments"), money_sum("invoice_amount").alias("invoiced")
    )
    claim_totals = claims.groupBy("sku_id").agg(
        F.count("*").alias("claims"),
        money_sum("deduction_amount").alias("gross_amount"),
        money_sum("deduction_amount", where="NOT is_valid").alias("invalid_amount"),
    )
    totals = (
        lookup_dimension(
            union_by_name([shipment_totals, claim_totals]),
            products,
            "sku_id",
            "category",
            "brand",
        )
        .rollup("category", "brand", "sku_id")
        .agg(
            F.expr(
                "array('sku', 'brand', 'category', 'total')[bit_count(grouping_id())] AS level"
            ),
            F.expr("zeroifnull(sum(shipments)) AS shipments"),
            money_sum("invoiced").alias("invoiced"),
            F.expr("zeroifnull(sum(claims)) AS claims"),
            money_sum("gross_amount").alias("gross_amount"),
            money_sum("invalid_amount").alias("invalid_amount"),
        )
        .withColumn("deduction_rate_pct", percent("gross_amount", "invoiced"))
    )
    return totals.select("level", *(name for name in totals.columns if name != "level"))


def shipment_net_revenue(shipments: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute each shipment's net revenue after deductions and recoveries."""
    return (
        with_claim_totals(
            shipments,
            claims,
            F.count("*").alias("claims"),
            money_sum("deduction_amount").alias("gross_amount"),
            money_sum("recovered_amount").alias("recovered_amount"),
            F.collect_set("reason_code").alias("codes"),
        )
        .fillna(0, ["claims", "gross_amount", "recovered_amount"])
        .select(
            "shipment_id",
            "retailer_id",
            "invoice_amount",
            "claims",
            "gross_amount",
            "recovered_amount",
            round_half_up("invoice_amount - gross_amount + recovered_amount", 2).alias(
                "net_revenue"
            ),
            F.expr("gross_amount > invoice_amount AS over_deducted"),
            F.expr(
                "if(size(codes) > 0, array_join(sort_array(codes), ','), NULL) AS reason_codes"
            ),
        )
    )


def reason_cooccurrence(claims: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of reason codes on the same known shipment.

    A lift above 1 means a pair occurs more often than by chance. Shipments are pre-aggregated by
    reason set, so the number of generated pairs scales with the codes rather than the shipments.
    """
    shipments_and_claims = union_by_name(
        [
            shipments.selectExpr("shipment_id", "true AS shipped"),
            claims.select("shipment_id", "reason_code").dropna(),
        ]
    )
    reason_sets = checkpoint(
        shipments_and_claims.groupBy("shipment_id")
        .agg(
            F.sort_array(F.collect_set("reason_code")).alias("reasons"),
            F.bool_or("shipped").alias("shipped"),
        )
        .filter("shipped")
        .groupBy("reasons")
        .count()
    )

    def count_shipments_by_reason(suffix: str) -> DataFrame:
        exploded = reason_sets.select(
            F.explode("reasons").alias(f"reason_{suffix}"), "count"
        )
        return exploded.groupBy(f"reason_{suffix}").agg(
            F.sum("count").alias(f"shipments_{suffix}")
        )

    return (
        reason_sets.withColumn("reason_a", F.explode("reasons"))
        .withColumn("reason_b", F.explode("reasons"))
        .filter("reason_a < reason_b")
        .groupBy("reason_a", "reason_b")
        .agg(F.sum("count").alias("shipments_both"))
        .join(count_shipments_by_reason("a"), "reason_a")
        .join(count_shipments_by_reason("b"), "reason_b")
        .withColumn(
            "population", reason_sets.agg(F.sum("count").cast("double")).scalar()
        )
        .selectExpr(
            "reason_a",
            "reason_b",
            "shipments_a",
            "shipments_b",
            "shipments_both",
            "population * shipments_both / (double(shipments_a) * shipments_b) AS lift",
        )
    )
