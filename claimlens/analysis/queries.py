"""Entry points that run each analysis against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlens.analysis import (
    accruals,
    backtest,
    cube,
    disputes,
    estimates,
    leakage,
    logistics,
    retailers,
    trends,
)
from claimlens.models.dataset import Dataset
from claimlens.sources.storage import create_session_folder
from claimlens.sources.versions import VersionedFolder


def retailer_invalid_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank retailers by invalid claim rate and report its trend."""
    return retailers.retailer_invalid_trend(Dataset(spark, data_dir).claims)


def deduction_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank retailers by their share of total deductions."""
    data = Dataset(spark, data_dir)
    return retailers.deduction_concentration(data.claims, data.shipments)


def retailer_otif_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly OTIF rates with each retailer's threshold."""
    data = Dataset(spark, data_dir)
    return retailers.retailer_otif_compliance(data.shipments, data.retailers)


def retailer_behavior_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the strongest change point in each retailer's monthly claim rate."""
    data = Dataset(spark, data_dir)
    return retailers.retailer_behavior_shifts(data.claims, data.shipments)


def dispute_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each retailer's queue of invalid, undisputed claims."""
    return disputes.dispute_queue(Dataset(spark, data_dir).claims)


def auto_dispute_backtest(
    spark: SparkSession,
    data_dir: str,
    min_history: int = 20,
    min_invalid_pct: float = 75.0,
) -> DataFrame:
    """Backtest auto-disputing all claims in categories with a high historical invalid rate."""
    claims = Dataset(spark, data_dir).claims
    return backtest.auto_dispute_backtest(claims, min_history, min_invalid_pct)


def open_claim_aging(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Aggregate invalid, undisputed claims by retailer and age band."""
    data = Dataset(spark, data_dir)
    return disputes.open_claim_aging(data.claims, data.read("dim_dispute_terms"), as_of)


def recovery_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the recovery from disputing open invalid claims."""
    return disputes.recovery_opportunity(Dataset(spark, data_dir).claims)


def dispute_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dispute win rates, amounts and resolution times."""
    return disputes.dispute_performance(Dataset(spark, data_dir).claims)


def warehouse_otif_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between OTIF penalties and delivery failures per warehouse."""
    data = Dataset(spark, data_dir)
    return logistics.warehouse_otif_correlation(data.shipments, data.claims)


def short_ship_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shortage claims with actual case shortages per warehouse."""
    data = Dataset(spark, data_dir)
    return logistics.short_ship_by_warehouse(data.shipments, data.claims)


def otif_claim_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute OTIF penalties to dock congestion, carrier failure or warehouse error."""
    data = Dataset(spark, data_dir)
    return logistics.otif_claim_causes(data.claims, data.shipments)


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's actual and advertised on-time rates and late penalties."""
    data = Dataset(spark, data_dir)
    return logistics.carrier_scorecard(data.shipments, data.claims, data.carriers)


def unclaimed_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery failures that have no matching claim yet."""
    data = Dataset(spark, data_dir)
    return logistics.unclaimed_failures(data.shipments, data.claims)


def root_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deductions by quarter, root cause and responsible party."""
    data = Dataset(spark, data_dir)
    return leakage.root_cause_breakdown(data.claims, data.shipments)


def product_leakage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and deductions by product, brand and category."""
    data = Dataset(spark, data_dir)
    return leakage.product_leakage_rollup(data.shipments, data.claims, data.products)


def leakage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of deductions by channel, region, carrier tier and root cause."""
    data = Dataset(spark, data_dir)
    return cube.leakage_cube(data.claims, data.shipments, data.dimensions)


def shipment_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shipment's net revenue after deductions and recoveries."""
    data = Dataset(spark, data_dir)
    return leakage.shipment_net_revenue(data.shipments, data.claims)


def reason_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of reason codes that co-occur on the same shipment."""
    data = Dataset(spark, data_dir)
    return leakage.reason_cooccurrence(data.claims, data.shipments)


def trailing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monthly spikes and drops per retailer and reason against a trailing baseline."""
    return trends.trailing_anomalies(Dataset(spark, data_dir).claims)


def rolling_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retailer's daily deductions with rolling four-week totals."""
    return trends.rolling_deductions(Dataset(spark, data_dir).claims)


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative deductions by ship month and lag."""
    data = Dataset(spark, data_dir)
    return accruals.claim_lag_triangle(data.claims, data.shipments)


def deduction_accruals(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Estimate the accrual for future deductions per ship month."""
    data = Dataset(spark, data_dir)
    return accruals.deduction_accruals(data.claims, data.shipments, as_of)


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline quarterly amount per retailer and reason, excluding outliers."""
    return trends.clipped_baselines(Dataset(spark, data_dir).claims)


def approx_claimed_shipments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write HLL sketches per retailer and quarter, then estimate distinct claimed shipments."""
    sketches = estimates.shipment_sketches(Dataset(spark, data_dir).claims)
    sketch_store = VersionedFolder(
        spark, output_dir or create_session_folder(spark, "sketches")
    )
    sketch_store.write(sketches)
    return estimates.approx_claimed_shipments(sketch_store.read(sketches.schema))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 claim amounts per reason and quarter."""
    return estimates.approx_amount_quantiles(Dataset(spark, data_dir).claims)


def approx_claim_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the retailer, warehouse and product combinations with the most claims."""
    return estimates.approx_claim_hotspots(Dataset(spark, data_dir).claims)
