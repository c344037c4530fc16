"""Entry points for running each model against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlens.learning import effects, forecast, outliers, predictions, segments
from claimlens.learning.predictions import CUTOFF
from claimlens.models.dataset import Dataset


def predict_claim_validity(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each new or unreviewed claim is valid."""
    data = Dataset(spark, data_dir)
    return predictions.predict_claim_validity(
        data.claims, data.shipments, data.retailers, cutoff
    )


def predict_dispute_win(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that disputing each recent claim recovers money."""
    data = Dataset(spark, data_dir)
    return predictions.predict_dispute_win(
        data.claims, data.shipments, data.retailers, cutoff
    )


def predict_shipment_deductions(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each recent shipment incurs a claim."""
    data = Dataset(spark, data_dir)
    return predictions.predict_shipment_deductions(
        data.shipments, data.claims, data.retailers, cutoff
    )


def leakage_driver_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate loss per shipment by retailer, warehouse, carrier and SKU, mutually adjusted."""
    data = Dataset(spark, data_dir)
    return effects.leakage_driver_effects(data.shipments, data.claims)


def forecast_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each retailer's deductions for next quarter and backtest on the latest quarter."""
    return forecast.forecast_deductions(Dataset(spark, data_dir).claims)


def segment_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster retailers into four segments with similar deduction profiles."""
    return segments.segment_retailers(Dataset(spark, data_dir).claims)


def unusual_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all claims by outlier score relative to their peer groups."""
    data = Dataset(spark, data_dir)
    return outliers.unusual_claims(data.claims, data.shipments, data.retailers)
