"""Binned range join of days to the date ranges that contain them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bin widths in days: about a month, and more than the whole calendar for open-ended spans.
NARROW_BIN_DAYS = 32
WIDE_BIN_DAYS = 1 << 22
MAX_NARROW_SPAN_DAYS = 12 * NARROW_BIN_DAYS


def range_join_days(
    days: DataFrame, spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``days`` to ``spans`` on ``keys`` and ``first_day <= day <= last_day``.

    Dates are grouped into bins that become part of the join key, so a day is compared only with
    nearby spans. Pre-aggregate ``days`` by keys and day, and ``spans`` by keys and date range: the
    work per key is then bounded by the number of dates, regardless of the underlying row count.
    """

    def build_bin_expr(date_column: str) -> str:
        return f"floor(unix_date({date_column}) / _width)"

    is_narrow_span = f"datediff(last_day, first_day) <= {MAX_NARROW_SPAN_DAYS}"
    binned_spans = (
        spans.filter("first_day <= last_day")
        .selectExpr(
            "*", f"if({is_narrow_span}, {NARROW_BIN_DAYS}, {WIDE_BIN_DAYS}) AS _width"
        )
        .selectExpr(
            "*",
            f"explode(sequence({build_bin_expr('first_day')}, {build_bin_expr('last_day')})) AS _bin",
        )
    )
    binned_days = days.selectExpr(
        "*", f"explode(array({NARROW_BIN_DAYS}, {WIDE_BIN_DAYS})) AS _width"
    ).withColumn("_bin", F.expr(build_bin_expr("day")))
    return (
        binned_days.join(binned_spans, [*keys, "_width", "_bin"])
        .filter("day BETWEEN first_day AND last_day")
        .drop("_width", "_bin")
    )
