"""Individual staging and enrichment steps, each returning its output alongside its inputs.

Use them to debug how a row was transformed without building a full model.
"""

from pyspark.sql import DataFrame, SparkSession

from claimlens.functions import rules
from claimlens.models import enrichment, staging
from claimlens.models.dataset import Dataset
from claimlens.operators.joins import lookup_dimension


def deduction_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw claims that pass the staging filter."""
    return staging.filter_valid_deductions(Dataset(spark, data_dir).raw_claims)


def shipment_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw shipments that pass the staging filter."""
    return staging.filter_valid_shipments(Dataset(spark, data_dir).raw_shipments)


def normalize_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's reason code and description, before and after staging."""
    return _compare_raw_and_staged(
        Dataset(spark, data_dir), "reason_code", "reason_description"
    )


def round_half_away(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's amount and share of the invoice, before and after rounding."""
    return _compare_raw_and_staged(
        Dataset(spark, data_dir), "deduction_amount", "deduction_pct"
    )


def null_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's recovered amount and net loss, before and after filling nulls with 0."""
    return _compare_raw_and_staged(
        Dataset(spark, data_dir), "recovered_amount", "net_loss"
    )


def period_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start of the calendar month and quarter for each claim's deduction date."""
    claims = Dataset(spark, data_dir).claims
    return claims.select(
        "deduction_id", "deduction_date", "month_start", "quarter_start"
    )


def minutes_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes from appointment to arrival for each shipment."""
    shipments = Dataset(spark, data_dir).shipments
    return shipments.select(
        "shipment_id", "appointment_dt", "arrival_dt", "minutes_late"
    )


def shortage_and_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's shortage in cases and its reported fill rate as a percentage."""
    return Dataset(spark, data_dir).shipments.select(
        "shipment_id",
        "cases_ordered",
        "cases_received",
        "shortage_cases",
        "fill_rate_pct",
    )


def dimension_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the retailer name that the marts use for each raw claim."""
    dataset = Dataset(spark, data_dir)
    joined_df = lookup_dimension(
        dataset.raw_claims, dataset.retailers, "retailer_id", "retailer_name"
    )
    return joined_df.select("deduction_id", "retailer_id", "retailer_name")


def join_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retailer, warehouse, SKU and carrier attributes joined to each claim."""
    dataset = Dataset(spark, data_dir)
    join_keys = ("retailer_id", "warehouse_id", "sku_id", "carrier_id")
    claims = dataset.claims.select("deduction_id", *join_keys)
    return enrichment.join_dimensions(claims, dataset.dimensions).drop(*join_keys)


def join_shipment_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipment attributes joined to each claim."""
    dataset = Dataset(spark, data_dir)
    claims = dataset.claims.select("shipment_id", "deduction_id")
    return enrichment.join_shipment_context(claims, dataset.shipments)


def retailer_caused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each claim is attributed to the retailer."""
    dataset = Dataset(spark, data_dir)
    input_columns = ("deduction_id", "is_valid", "reason_code", "dock_delay_hours")
    joined_df = enrichment.join_shipment_context(dataset.claims, dataset.shipments)
    return joined_df.select(
        *input_columns, rules.retailer_caused().alias("retailer_caused")
    )


def supplier_caused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each claim is attributed to the supplier."""
    is_supplier_caused = rules.supplier_caused().alias("supplier_caused")
    return Dataset(spark, data_dir).claims.select(
        "deduction_id", "is_valid", "reason_code", is_supplier_caused
    )


def dispute_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each claim as won, lost, accepted or awaiting dispute."""
    input_columns = ("deduction_id", "is_valid", "is_disputed", "recovered_amount")
    outcome = rules.dispute_outcome().alias("dispute_outcome")
    return Dataset(spark, data_dir).claims.select(*input_columns, outcome)


def dispute_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dispute priority of each claim."""
    input_columns = ("deduction_id", "is_valid", "deduction_amount")
    priority = rules.dispute_priority().alias("dispute_priority")
    return Dataset(spark, data_dir).claims.select(*input_columns, priority)


def root_cause_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root cause bucket of each claim."""
    root_cause = rules.root_cause_bucket().alias("root_cause_bucket")
    return Dataset(spark, data_dir).claims.select(
        "deduction_id", "reason_code", root_cause
    )


def _compare_raw_and_staged(dataset: Dataset, *columns: str) -> DataFrame:
    cleaned_columns = staging.cleaned_claim_columns()
    staged_columns = [cleaned_columns[name].alias(f"staged_{name}") for name in columns]
    return dataset.raw_claims.select("deduction_id", *columns, *staged_columns)
