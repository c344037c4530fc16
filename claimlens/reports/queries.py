"""Report and dashboard tables, computed directly from a data folder's raw facts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.marts.definitions import (
    ANOMALIES,
    EXECUTIVE,
    REASONS,
    RETAILERS,
    WAREHOUSES,
)
from claimlens.models.dataset import Dataset
from claimlens.reports import anomaly_views, headlines, rankings, reason_views


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline totals across all quarters."""
    return headlines.executive_summary(EXECUTIVE.from_raw(spark, data_dir))


def quarterly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross deductions, rates, trend and unrecovered amount by quarter."""
    return headlines.quarterly_view(EXECUTIVE.from_raw(spark, data_dir))


def metric_trend(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = headlines.TREND_METRICS
) -> DataFrame:
    """Return a quarterly time series for each selected metric."""
    return headlines.metric_trend(EXECUTIVE.from_raw(spark, data_dir), metrics)


def top_retailers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` retailers by deduction amount."""
    return rankings.top_retailers(RETAILERS.from_raw(spark, data_dir), k)


def retailer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all retailers by deduction amount, with their mean rates."""
    return rankings.retailer_summary(RETAILERS.from_raw(spark, data_dir))


def leakage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank retailers by leakage score per quarter, overall and within their channel."""
    return rankings.leakage_ranking(RETAILERS.from_raw(spark, data_dir))


def top_warehouses(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` warehouses by deduction amount."""
    return rankings.top_warehouses(WAREHOUSES.from_raw(spark, data_dir), k)


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all warehouses by deduction amount, with their mean failure rates."""
    return rankings.warehouse_summary(WAREHOUSES.from_raw(spark, data_dir))


def fastest_growing_reasons(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return the top ``k`` reason codes by growth in claim count."""
    return reason_views.fastest_growing_reasons(REASONS.from_raw(spark, data_dir), k)


def distinct_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct reason codes, without normalizing their spelling."""
    return reason_views.distinct_reasons(Dataset(spark, data_dir).raw_claims)


def anomaly_view(
    spark: SparkSession, data_dir: str, only_anomalies: bool = True
) -> DataFrame:
    """Return the flagged quarters by descending amount z-score."""
    return anomaly_views.anomaly_view(
        ANOMALIES.from_raw(spark, data_dir), only_anomalies
    )


def top_anomalies(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` most extreme anomalies, whether spikes or drops."""
    return anomaly_views.top_anomalies(ANOMALIES.from_raw(spark, data_dir), k)


def top_spikes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` spikes by amount z-score."""
    return anomaly_views.top_spikes(ANOMALIES.from_raw(spark, data_dir), k)
