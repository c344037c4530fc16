"""OLAP cube of deductions by channel, region, carrier tier and root cause."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.functions.exact import money_sum
from claimlens.models.enrichment import Dimensions, join_dimensions
from claimlens.models.pairing import weighted_by_repeats
from claimlens.operators.stacking import union_and_sum

CUBE_DIMENSIONS = (
    "retailer_channel",
    "warehouse_region",
    "carrier_tier",
    "root_cause_bucket",
)
AMOUNT_COLUMNS = ("gross_amount", "invalid_amount", "recovered_amount")
GROUPING_SETS = [
    dims
    for size in range(len(CUBE_DIMENSIONS) + 1)
    for dims in combinations(CUBE_DIMENSIONS, size)
]

GROUPING_ID_EXPR = "int(grouping_id()) AS rolled_up"


def leakage_cube(
    claims: DataFrame, shipments: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Aggregate enriched claims over every grouping set of the cube dimensions.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, distinguishing subtotals from null keys.
    """
    totals = _totals(
        _with_cube_dimensions(weighted_by_repeats(claims, shipments), dimensions)
    )
    shipment_counts = _count_distinct_shipments(
        _with_cube_dimensions(claims, dimensions)
    )
    cube = union_and_sum([totals, shipment_counts], ["rolled_up", *CUBE_DIMENSIONS])
    return cube.select(
        "rolled_up", *CUBE_DIMENSIONS, "claims", "shipments", *AMOUNT_COLUMNS
    )


def _with_cube_dimensions(claims: DataFrame, dimensions: Dimensions) -> DataFrame:
    enriched_claims = join_dimensions(claims, dimensions)
    return enriched_claims.withColumn("root_cause_bucket", rules.root_cause_bucket())


def _totals(claims: DataFrame) -> DataFrame:
    """Pre-aggregate the additive measures at the finest grain, then expand them into the cube."""
    base_totals = claims.groupBy(*CUBE_DIMENSIONS).agg(
        F.sum("weight").alias("claims"),
        money_sum("deduction_amount", times="weight").alias("gross_amount"),
        money_sum("deduction_amount", where="NOT is_valid", times="weight").alias(
            "invalid_amount"
        ),
        money_sum("recovered_amount", times="weight").alias("recovered_amount"),
    )
    amount_aggs = [money_sum(name).alias(name) for name in AMOUNT_COLUMNS]
    return base_totals.cube(*CUBE_DIMENSIONS).agg(
        F.expr(GROUPING_ID_EXPR), F.sum("claims").alias("claims"), *amount_aggs
    )


def _count_distinct_shipments(claims: DataFrame) -> DataFrame:
    """Count distinct shipments exactly, without shuffling each ID once per grouping set.

    Shipments whose claims fall in the same set of cube cells contribute equally to every grouping
    set. They are counted together first, and only the distinct cell sets are expanded.
    """
    return (
        claims.dropna(subset="shipment_id")
        .groupBy("shipment_id")
        .agg(F.sort_array(F.collect_set(F.struct(*CUBE_DIMENSIONS))).alias("cells"))
        .groupBy("cells")
        .count()
        .select(
            F.expr("unhex(md5(to_json(cells))) AS footprint"),
            "count",
            F.inline("cells"),
        )
        .groupingSets(
            [("footprint", *dims) for dims in GROUPING_SETS],
            "footprint",
            *CUBE_DIMENSIONS
        )
        .agg(F.expr(GROUPING_ID_EXPR), F.max("count").alias("shipments"))
        .drop("footprint")
    )
