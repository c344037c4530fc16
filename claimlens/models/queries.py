"""Queries for the staged and enriched tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimlens.models import enrichment
from claimlens.models.dataset import Dataset


def stage_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned claims shared by all downstream models."""
    return Dataset(spark, data_dir).claims


def stage_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned shipments for all downstream models, with lateness and shortage metrics."""
    return Dataset(spark, data_dir).shipments


def deductions_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims enriched with dimension attributes, shipment details and fault attribution."""
    dataset = Dataset(spark, data_dir)
    return enrichment.deductions_enriched(
        dataset.claims, dataset.shipments, dataset.dimensions
    )


def preview_deductions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return up to ``n`` arbitrary raw claims."""
    return Dataset(spark, data_dir).raw_claims.limit(n)
