"""Intermediate mart aggregates and metrics, for tracing how a published value was derived."""

from pyspark.sql import DataFrame, SparkSession

from claimlens.functions import scores
from claimlens.functions.exact import decimals_to_doubles
from claimlens.marts import anomalies, executive, reasons, retailers, warehouses
from claimlens.marts.definitions import ANOMALIES, EXECUTIVE, REASONS, RETAILERS
from claimlens.marts.totals import claim_totals
from claimlens.models.dataset import Dataset
from claimlens.operators.ordering import with_row_number

RATE_COLUMNS = ("deduction_rate_pct", "recovery_rate_pct", "invalid_rate_pct")
ZSCORE_COLUMNS = ("count_zscore", "amount_zscore")
RETAILER_QUARTER_KEYS = (*retailers.RETAILER_KEYS, "fiscal_quarter")


def quarterly_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded claim totals per quarter."""
    return decimals_to_doubles(
        executive.quarterly_deductions(Dataset(spark, data_dir).raw_claims)
    )


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment counts and unrounded revenue per quarter."""
    return decimals_to_doubles(
        executive.quarterly_revenue(Dataset(spark, data_dir).raw_shipments)
    )


def join_quarter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join quarterly claim totals with quarterly revenue."""
    return executive.join_quarter_revenue(
        quarterly_deductions(spark, data_dir), quarterly_revenue(spark, data_dir)
    )


def unrecovered_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid deductions, recoveries and the unrecovered amount per quarter."""
    return EXECUTIVE.from_raw(spark, data_dir).select(
        "fiscal_quarter", "invalid_deductions", "recovered", "unrecovered_opportunity"
    )


def kpi_qoq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarter-over-quarter changes in the executive KPIs."""
    return EXECUTIVE.from_raw(spark, data_dir).select(
        "fiscal_quarter",
        "deduction_qoq_change",
        "invalid_rate_qoq_pts",
        "deduction_rate_qoq_pts",
    )


def trend_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross deductions and their trend direction per quarter."""
    kpis = EXECUTIVE.from_raw(spark, data_dir)
    return kpis.select("fiscal_quarter", "gross_deductions", "trend_direction")


def filtered_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid and disputed totals per retailer id and quarter, before the rollup by name."""
    keys = ("retailer_id", "fiscal_quarter")
    totals = decimals_to_doubles(
        claim_totals(Dataset(spark, data_dir).raw_claims, keys)
    )
    mean_days = "try_divide(dispute_days_sum, settled_disputes) AS mean_dispute_days"
    return totals.selectExpr(
        *keys, "invalid_claims", "invalid_sum", "disputed_claims", mean_days
    )


def retailer_quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded claim totals per retailer and quarter."""
    dataset = Dataset(spark, data_dir)
    return decimals_to_doubles(
        retailers.retailer_quarter_totals(dataset.raw_claims, dataset.retailers)
    )


def safe_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three rates per retailer and quarter, null if the denominator is zero or null."""
    return RETAILERS.from_raw(spark, data_dir).select(
        *RETAILER_QUARTER_KEYS, *RATE_COLUMNS
    )


def leakage_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retailer's leakage score with its component rates."""
    return RETAILERS.from_raw(spark, data_dir).select(
        *RETAILER_QUARTER_KEYS, *RATE_COLUMNS, "leakage_score"
    )


def retailer_qoq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each retailer's metrics from its previous row."""
    qoq_columns = ("invalid_rate_qoq_pts", "deduction_amt_qoq_change")
    return RETAILERS.from_raw(spark, data_dir).select(
        *RETAILER_QUARTER_KEYS, *qoq_columns
    )


def mart_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the rows of the retailer mart in published sort order."""
    df = RETAILERS.from_raw(spark, data_dir).select(
        *RETAILER_QUARTER_KEYS, "gross_deduction_amt"
    )
    return with_row_number(df, RETAILERS.row_order())


def warehouse_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment and compliance failure counts per warehouse and quarter."""
    dataset = Dataset(spark, data_dir)
    return decimals_to_doubles(
        warehouses.warehouse_compliance(dataset.raw_shipments, dataset.warehouses)
    )


def warehouse_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded claim totals per warehouse and quarter, with or without shipments."""
    return decimals_to_doubles(
        warehouses.warehouse_deductions(Dataset(spark, data_dir).raw_claims)
    )


def join_warehouse_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join compliance failures with claim totals by warehouse and quarter."""
    return warehouses.join_warehouse_deductions(
        warehouse_compliance(spark, data_dir), warehouse_deductions(spark, data_dir)
    )


def reason_quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim totals per reason code, description and quarter."""
    return reasons.reason_quarter_totals(Dataset(spark, data_dir).raw_claims)


def reason_qoq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each reason's claim count from its previous row."""
    count_columns = ("total", "prior_qtr_count", "count_qoq_change")
    return REASONS.from_raw(spark, data_dir).select(*reasons.GRAIN, *count_columns)


def retailer_reason_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series data points used for anomaly detection."""
    return decimals_to_doubles(_series_points(Dataset(spark, data_dir)))


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data point with the unrounded mean and standard deviation of its series."""
    stats_df = anomalies.series_stats(_series_points(Dataset(spark, data_dir)))
    return stats_df.select(
        *anomalies.GRAIN, "count_mean", "count_sd", "amount_mean", "amount_sd"
    )


def series_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and amount z-scores of each data point."""
    return ANOMALIES.from_raw(spark, data_dir).select(*anomalies.GRAIN, *ZSCORE_COLUMNS)


def zscore_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute z-scores of each data point."""
    magnitudes = [
        scores.abs_score(name).alias(f"{name}_magnitude") for name in ZSCORE_COLUMNS
    ]
    return ANOMALIES.from_raw(spark, data_dir).select(*anomalies.GRAIN, *magnitudes)


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data point's z-scores with the resulting anomaly flag and direction."""
    flags = ("is_anomaly", "anomaly_direction")
    return ANOMALIES.from_raw(spark, data_dir).select(
        *anomalies.GRAIN, *ZSCORE_COLUMNS, *flags
    )


def anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the rows of the anomaly mart in published sort order."""
    return with_row_number(
        anomaly_flags(spark, data_dir), ANOMALIES.row_order(), "bigint"
    )


def _series_points(dataset: Dataset) -> DataFrame:
    return anomalies.retailer_reason_totals(dataset.raw_claims, dataset.retailers)
