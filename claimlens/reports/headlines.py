"""Views of the executive KPI mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.exact import percent
from claimlens.operators.ordering import ascending

SUMMED_METRICS = (
    "total_invoiced",
    "gross_deductions",
    "invalid_deductions",
    "recovered",
    "net_loss",
    "unrecovered_opportunity",
    "total_deductions",
    "invalid_count",
)

# Metrics that can be charted as a time series.
TREND_METRICS = (
    "gross_deductions",
    "invalid_rate_pct",
    "recovery_rate_pct",
    "unrecovered_opportunity",
)


def executive_summary(kpis: DataFrame) -> DataFrame:
    """Aggregate all quarters into one row of totals. The invalid rate is by count, not by amount."""
    totals = kpis.agg(
        *(F.expr(f"zeroifnull(sum({name})) AS {name}") for name in SUMMED_METRICS)
    )
    return totals.withColumns(
        {
            "deduction_rate_pct": percent("gross_deductions", "total_invoiced", 2),
            "invalid_rate_pct": percent("invalid_count", "total_deductions", 1),
        }
    )


def quarterly_view(kpis: DataFrame) -> DataFrame:
    """Select the key management KPIs, ordered by quarter."""
    return kpis.select(
        "fiscal_quarter",
        "gross_deductions",
        "invalid_rate_pct",
        "deduction_rate_pct",
        "recovery_rate_pct",
        "trend_direction",
        "unrecovered_opportunity",
    ).orderBy(*ascending("fiscal_quarter"))


def metric_trend(kpis: DataFrame, metrics: Sequence[str] = TREND_METRICS) -> DataFrame:
    """Unpivot the selected metrics to long format for charting, keeping rows with null values."""
    if not metrics or not set(metrics) <= set(TREND_METRICS):
        raise ValueError(
            f"Choose one or more of {', '.join(TREND_METRICS)}; got {metrics!r}"
        )
    series = kpis.unpivot("fiscal_quarter", list(metrics), "metric", "metric_value")
    return series.select("metric", "fiscal_quarter", "metric_value").orderBy(
        *ascending("metric", "fiscal_quarter")
    )
