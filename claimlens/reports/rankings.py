"""Retailer and warehouse rankings computed from their marts. Rows with a null name are excluded.

Names come from the dimension tables, which bounds the size of every window in this module.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.ordering import top


def retailer_summary(performance: DataFrame) -> DataFrame:
    """Aggregate all quarters by retailer and rank by descending deduction amount."""
    amount_columns = ("gross_deduction_amt", "invalid_deduction_amt", "recovered_amt")
    rate_columns = ("invalid_rate_pct", "recovery_rate_pct", "leakage_score")
    totals = _aggregate_all_quarters(
        performance, ["retailer_name"], amount_columns, rate_columns
    )
    return _with_rank(totals, F.desc("gross_deduction_amt"), F.asc("retailer_name"))


def warehouse_summary(otif: DataFrame) -> DataFrame:
    """Aggregate all quarters by warehouse name and region and rank by descending deduction amount."""
    amount_columns = ("total_deduction_amt", "invalid_deduction_amt")
    rate_columns = ("late_pct", "short_pct", "deductions_per_shipment")
    totals = _aggregate_all_quarters(
        otif, ["warehouse_name", "region"], amount_columns, rate_columns
    )
    return _with_rank(
        totals, F.desc("total_deduction_amt"), F.asc("warehouse_name"), F.asc("region")
    )


def top_retailers(performance: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` retailers by deduction amount, with their mean invalid rate."""
    metrics_df = performance.selectExpr(
        "retailer_name",
        "gross_deduction_amt AS gross",
        "invalid_rate_pct AS invalid_rate",
    )
    totals = _aggregate_all_quarters(
        metrics_df, ["retailer_name"], ("gross",), ("invalid_rate",)
    )
    return top(totals, [F.desc("gross"), F.asc("retailer_name")], k)


def top_warehouses(otif: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` warehouse names by deduction amount, with their mean late rate."""
    metrics_df = otif.selectExpr(
        "warehouse_name", "total_deduction_amt AS total_ded", "late_pct AS late"
    )
    totals = _aggregate_all_quarters(
        metrics_df, ["warehouse_name"], ("total_ded",), ("late",)
    )
    return top(totals, [F.desc("total_ded"), F.asc("warehouse_name")], k)


def leakage_ranking(performance: DataFrame) -> DataFrame:
    """Rank retailers by leakage score per quarter, overall and by channel. Rank 1 is the worst."""
    quarter_window = Window.partitionBy("fiscal_quarter")
    channel_window = Window.partitionBy("fiscal_quarter", "retailer_channel")
    leakage_desc = F.desc("leakage_score")
    return performance.dropna(subset=["retailer_name", "fiscal_quarter"]).select(
        "fiscal_quarter",
        "retailer_name",
        "retailer_channel",
        "deduction_aggressiveness",
        "leakage_score",
        F.rank().over(quarter_window.orderBy(leakage_desc)).alias("quarter_rank"),
        F.rank().over(channel_window.orderBy(leakage_desc)).alias("channel_rank"),
        F.median("leakage_score").over(quarter_window).alias("quarter_median"),
    )


def _aggregate_all_quarters(
    mart: DataFrame,
    keys: list[str],
    amount_columns: tuple[str, ...],
    rate_columns: tuple[str, ...],
) -> DataFrame:
    sums = [F.expr(f"zeroifnull(sum({name})) AS {name}") for name in amount_columns]
    means = [F.avg(name).alias(name) for name in rate_columns]
    return mart.dropna(subset=keys).groupBy(*keys).agg(*sums, *means)


def _with_rank(totals: DataFrame, *order: Column) -> DataFrame:
    rank = F.row_number().over(Window.orderBy(*order))
    return totals.select(rank.alias("place"), "*").orderBy(*order)
