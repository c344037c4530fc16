"""Queries that build the marts from the raw facts in a data directory.

Each mart query publishes its result as CSV and returns the rows read back. Without an
``output_dir``, files go to the shared working directory and are kept until the application ends.
"""

from pyspark.sql import DataFrame, SparkSession

from claimlens.marts import definitions, executive
from claimlens.models.dataset import Dataset
from claimlens.plans.publish import load_marts, publish_mart
from claimlens.sources.storage import create_session_folder


def executive_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return quarterly deductions, recoveries and trends against invoiced revenue."""
    return _publish_and_load_mart(definitions.EXECUTIVE, spark, data_dir, output_dir)


def retailer_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return rates, quarter-over-quarter changes and a leakage score per retailer and quarter."""
    return _publish_and_load_mart(definitions.RETAILERS, spark, data_dir, output_dir)


def warehouse_otif(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return delivery failures and claims per warehouse and quarter."""
    return _publish_and_load_mart(definitions.WAREHOUSES, spark, data_dir, output_dir)


def reason_code_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return claim volume, invalid rate and growth per reason and quarter."""
    return _publish_and_load_mart(definitions.REASONS, spark, data_dir, output_dir)


def deduction_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return anomaly scores for each quarter in each retailer and reason series."""
    return _publish_and_load_mart(definitions.ANOMALIES, spark, data_dir, output_dir)


def shipments_with_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of shipments with claims per quarter."""
    return executive.shipments_with_deductions(Dataset(spark, data_dir).raw_claims)


def _publish_and_load_mart(
    mart: definitions.Mart, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    output_dir = output_dir or create_session_folder(spark, "marts")
    publish_mart(mart, mart.from_raw(spark, data_dir), output_dir)
    return load_marts(spark, output_dir, [mart])[mart.folder]
