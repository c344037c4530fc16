"""Test report parameters, tie-breaking and row order."""

import pytest

from claimlens.marts import anomalies, executive, retailers
from claimlens.reports import anomaly_views, headlines, queries, rankings
from tests.support import make_df, values


def test_top_retailers_breaks_ties_by_name_and_excludes_null_names(spark):
    gross = [("b", 5.0), ("B", 2.0), ("B", 3.0), (None, 99.0), ("c", None)]
    rows = [
        {"retailer_name": name, "gross_deduction_amt": amount} for name, amount in gross
    ]
    top_df = rankings.top_retailers(make_df(spark, retailers.SCHEMA, rows), k=5)
    assert values(top_df, "place", "retailer_name", "gross") == [
        (1, "B", 5),
        (2, "b", 5),
        (3, "c", 0),
    ]


def test_rates_use_unweighted_average(spark):
    rows = [
        {"retailer_name": "A", "total_deductions": 1, "invalid_rate_pct": 100.0},
        {"retailer_name": "A", "total_deductions": 999, "invalid_rate_pct": 0.0},
    ]
    summary_df = rankings.retailer_summary(make_df(spark, retailers.SCHEMA, rows))
    assert values(summary_df, "invalid_rate_pct", "recovery_rate_pct") == [(50.0, None)]


def test_report_ranks_by_absolute_zscore_and_dashboard_by_signed_zscore(
    spark, either_size
):
    scores = [(2.1, "spike"), (-2.9, "drop"), (1.0, "normal"), (2.5, "spike")]
    mart_df = make_df(
        spark,
        anomalies.SCHEMA,
        [
            {
                "amount_zscore": z,
                "anomaly_direction": direction,
                "is_anomaly": direction != "normal",
            }
            for z, direction in scores
        ],
    )
    unfiltered_df = anomaly_views.anomaly_view(mart_df, only_anomalies=False)
    assert values(anomaly_views.top_anomalies(mart_df), "amount_zscore") == [
        -2.9,
        2.5,
        2.1,
    ]
    assert values(anomaly_views.top_spikes(mart_df, k=1), "amount_zscore") == [2.5]
    assert values(unfiltered_df, "amount_zscore") == [2.5, 2.1, -2.9, 1.0]


def test_metric_trend_accepts_only_supported_metrics(spark):
    kpis = make_df(spark, executive.SCHEMA, [{"fiscal_quarter": "FY2024Q1"}])
    trend = headlines.metric_trend(kpis, ["recovery_rate_pct"])
    assert values(trend, "metric", "metric_value") == [("recovery_rate_pct", None)]
    with pytest.raises(ValueError, match="net_loss"):
        headlines.metric_trend(kpis, ["net_loss"])
