"""Query entry points that run the audits on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimlens.audits import claims, penalties, promotions, quality, shipments
from claimlens.marts.definitions import MARTS
from claimlens.models.dataset import Dataset
from claimlens.sources.storage import materialize


def audit_claim_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate claims against delivery records and compare with the recorded validity flag."""
    dataset = Dataset(spark, data_dir)
    return claims.audit_claim_validity(dataset.claims, dataset.shipments)


def claim_validity_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a heuristic validity probability for claims that delivery records cannot verify."""
    dataset = Dataset(spark, data_dir)
    return claims.claim_validity_prior(
        dataset.claims, dataset.retailers, dataset.reason_codes
    )


def attribute_to_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections for claims whose keys, invoice or period differ from their shipment's."""
    dataset = Dataset(spark, data_dir)
    return claims.attribute_to_shipment(dataset.claims, dataset.shipments)


def claim_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims with an incorrect booked net loss or invoice share."""
    return claims.claim_financials(Dataset(spark, data_dir).claims)


def double_billed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges billed under a different claim id."""
    dataset = Dataset(spark, data_dir)
    return claims.double_billed_claims(dataset.claims, dataset.shipments)


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of each retailer's invalid claims for manual review."""
    return claims.audit_sample(Dataset(spark, data_dir).claims, size, seed)


def fiscal_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments with a missing or incorrect fiscal period."""
    return shipments.fiscal_labels(Dataset(spark, data_dir).shipments)


def delivery_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments whose flags or fill rate contradict their timestamps and case counts."""
    return shipments.delivery_flags(Dataset(spark, data_dir).shipments)


def link_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each promotional claim to one promotion for the same retailer and product."""
    dataset = Dataset(spark, data_dir)
    return promotions.link_promotions(dataset.claims, dataset.promotions)


def promo_claim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each promotional claim's excess over the highest active allowance."""
    dataset = Dataset(spark, data_dir)
    return promotions.promo_claim_audit(
        dataset.claims, dataset.shipments, dataset.promotions
    )


def promotion_allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promotion's earned allowance with the amount claimed against it."""
    dataset = Dataset(spark, data_dir)
    return promotions.promotion_allowances(
        dataset.promotions, dataset.shipments, dataset.claims
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts, claimed amounts and the invalid rate in a single row."""
    dataset = Dataset(spark, data_dir)
    return quality.dataset_profile(
        dataset.raw_shipments, dataset.raw_claims, dataset.promotions
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys in the raw fact tables."""
    dataset = Dataset(spark, data_dir)
    table_names = {
        *quality.FOREIGN_KEYS,
        *(table for table, _ in quality.FOREIGN_KEY_TARGETS.values()),
    }
    return quality.orphan_keys({name: dataset.read(name) for name in table_names})


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the fact tables, whether exact duplicates or conflicting versions."""
    dataset = Dataset(spark, data_dir)
    fact_tables = ("fact_deductions", "fact_shipments", "fact_promotions")
    return quality.repeated_ids({name: dataset.read(name) for name in fact_tables})


def penalty_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claims that exceed the maximum penalty rate, per retailer and reason."""
    dataset = Dataset(spark, data_dir)
    return penalties.penalty_rate_audit(dataset.claims, dataset.retailers)
