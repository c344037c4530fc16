"""Fast approximate metrics computed from per-task sketches and partial aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.sizing import prepare_for_reuse

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

HOTSPOT_KEYS = ["retailer_id", "warehouse_id", "sku_id"]


def shipment_sketches(claims: DataFrame) -> DataFrame:
    """Count claims and build a mergeable HLL sketch of shipment IDs per retailer and quarter."""
    return claims.groupBy("retailer_id", "fiscal_quarter").agg(
        F.count("*").alias("claims"),
        F.hll_sketch_agg("shipment_id", SKETCH_PRECISION).alias("sketch"),
    )


def approx_claimed_shipments(sketches: DataFrame) -> DataFrame:
    """Estimate distinct claimed shipments by retailer and quarter, with subtotals and a total.

    Sketches from separate loads can be unioned without double-counting shipments.
    """
    keys = ("retailer_id", "fiscal_quarter")
    levels = F.lit(["retailer_quarter", "retailer", "quarter", "total"])
    return (
        sketches.cube(*keys)
        .agg(
            levels[F.grouping_id()].alias("level"),
            F.sum("claims").alias("claims"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        # An unmerged sketch's estimate uses its insertion history, which depends on row order.
        # Merging it with itself forces a deterministic estimate based only on its registers.
        .withColumn(
            "approx_shipments", F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
        )
        .select("level", *keys, "claims", "approx_shipments")
    )


def approx_amount_quantiles(claims: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 claim amounts per reason and quarter, without interpolation."""
    quantiles = F.percentile_approx(
        "deduction_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return claims.groupBy("reason_code", "fiscal_quarter").agg(
        F.count("*").alias("claims"),
        F.min("deduction_amount").alias("min_amount"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ),
        F.max("deduction_amount").alias("max_amount"),
    )


def approx_claim_hotspots(
    claims: DataFrame, support_denominator: int = 5_000
) -> DataFrame:
    """Find frequent retailer, warehouse and product combinations (heavy hitters).

    The minimum support is ``1 / support_denominator`` of the claims with non-null keys. Key
    cardinality is bounded by the dimensions, so no sketch is needed and the counts are exact.
    """
    counts = prepare_for_reuse(
        claims.dropna(subset=HOTSPOT_KEYS)
        .groupBy(*HOTSPOT_KEYS)
        .agg(F.count("*").alias("approx_claims"))
    )
    total = counts.agg(F.sum("approx_claims")).scalar()
    return counts.withColumn("total_claims", total).filter(
        F.col("approx_claims") * support_denominator >= F.col("total_claims")
    )
