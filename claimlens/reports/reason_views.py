"""Views of the reason mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.ordering import ascending, with_row_number, top


def distinct_reasons(reasons: DataFrame) -> DataFrame:
    """Return sorted distinct reason codes for use as filter options. Accepts the mart or claims."""
    codes = reasons.select("reason_code").dropna().distinct()
    return with_row_number(codes, ascending("reason_code"))


def reason_drilldown(reasons: DataFrame, reason_code: str) -> DataFrame:
    """Return the rows that exactly match ``reason_code``, in chronological order."""
    filtered_df = reasons.filter(F.col("reason_code") == reason_code)
    return with_row_number(
        filtered_df, ascending("fiscal_quarter", "reason_description")
    )


def fastest_growing_reasons(reasons: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` codes by mean quarter-over-quarter claim count change, even if negative."""
    growth = (
        reasons.dropna(subset=["reason_code", "count_qoq_change"])
        .groupBy("reason_code")
        .agg(F.avg("count_qoq_change").alias("avg_count_change"))
    )
    return top(growth, [F.desc("avg_count_change"), F.asc("reason_code")], k)
