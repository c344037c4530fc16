"""The management report and the dashboard: views of the published marts, keyed by title."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.marts.definitions import (
    ANOMALIES,
    EXECUTIVE,
    REASONS,
    RETAILERS,
    WAREHOUSES,
)
from claimlens.reports import anomaly_views, headlines, rankings, reason_views


def report(marts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the summary report tables for a batch run."""
    kpis = marts[EXECUTIVE.folder]
    return {
        "All quarters": headlines.executive_summary(kpis),
        "By quarter": headlines.quarterly_view(kpis),
        "Retailers that deduct most": rankings.top_retailers(marts[RETAILERS.folder]),
        "Warehouses that draw most deductions": rankings.top_warehouses(
            marts[WAREHOUSES.folder]
        ),
        "Fastest-growing reasons": reason_views.fastest_growing_reasons(
            marts[REASONS.folder]
        ),
        "Strongest anomalies": anomaly_views.top_anomalies(marts[ANOMALIES.folder]),
    }


def dashboard(
    marts: Mapping[str, DataFrame],
    metric: str = headlines.TREND_METRICS[0],
    reason_code: str | None = None,
    only_anomalies: bool = True,
) -> dict[str, DataFrame]:
    """Build the dashboard tables for the given filters.

    ``reason_code`` defaults to the first code in sort order.
    """
    kpis, reasons, anomalies = (
        marts[mart.folder] for mart in (EXECUTIVE, REASONS, ANOMALIES)
    )
    if reason_code is None:
        reason_code = reasons.agg(F.min("reason_code")).first()[0]
    return {
        "All quarters": headlines.executive_summary(kpis),
        "By quarter": headlines.quarterly_view(kpis),
        "Trend": headlines.metric_trend(kpis, [metric]),
        "Retailers": rankings.retailer_summary(marts[RETAILERS.folder]),
        "Warehouses": rankings.warehouse_summary(marts[WAREHOUSES.folder]),
        "Reason codes": reason_views.distinct_reasons(reasons),
        "Chosen reason": reason_views.reason_drilldown(reasons, reason_code),
        "Anomalies": anomaly_views.anomaly_view(anomalies, only_anomalies),
        "Sharpest spikes": anomaly_views.top_spikes(anomalies),
    }
