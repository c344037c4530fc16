"""Claim enrichment with dimension attributes, shipment details and fault attribution."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from claimlens.functions import rules
from claimlens.operators.joins import join_facts, lookup_dimension

ENRICHED_COLUMNS = (
    "deduction_id",
    "shipment_id",
    "deduction_date",
    "reason_code",
    "reason_description",
    "deduction_amount",
    "invoice_amount",
    "deduction_pct",
    "recovered_amount",
    "net_loss",
    "is_valid",
    "is_invalid",
    "is_disputed",
    "resolution_days",
    "promo_id",
    "fiscal_quarter",
    "fiscal_month",
    "retailer_name",
    "retailer_channel",
    "otif_threshold",
    "deduction_aggressiveness",
    "warehouse_name",
    "warehouse_region",
    "warehouse_tier",
    "sku_name",
    "product_category",
    "brand",
    "carrier_name",
    "carrier_on_time_rate",
    "carrier_tier",
    "shipment_on_time",
    "fill_rate",
    "dock_delay_hours",
    "asn_submitted",
    "label_compliant",
    "minutes_late",
    "retailer_caused",
    "supplier_caused",
    "dispute_outcome",
    "dispute_priority",
    "root_cause_bucket",
)


class Dimensions(NamedTuple):
    """The four dimension tables used to enrich facts."""

    retailers: DataFrame
    warehouses: DataFrame
    products: DataFrame
    carriers: DataFrame


def join_dimensions(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Join the four dimensions on each fact row's own foreign keys, keeping unmatched rows."""
    facts = lookup_dimension(
        facts,
        dimensions.retailers,
        "retailer_id",
        "retailer_name",
        "channel AS retailer_channel",
        "otif_threshold",
        "deduction_aggressiveness",
    )
    facts = lookup_dimension(
        facts,
        dimensions.warehouses,
        "warehouse_id",
        "warehouse_name",
        "region AS warehouse_region",
        "capacity_tier AS warehouse_tier",
    )
    facts = lookup_dimension(
        facts,
        dimensions.products,
        "sku_id",
        "sku_name",
        "category AS product_category",
        "brand",
    )
    return lookup_dimension(
        facts,
        dimensions.carriers,
        "carrier_id",
        "carrier_name",
        "on_time_rate AS carrier_on_time_rate",
        "tier AS carrier_tier",
    )


def join_shipment_context(claims: DataFrame, shipments: DataFrame) -> DataFrame:
    """Left join shipment delivery details onto claims.

    Each claim appears once per matching staged shipment row, or once with nulls if unmatched.
    """
    shipment_context = shipments.selectExpr(
        "shipment_id",
        "on_time AS shipment_on_time",
        "fill_rate",
        "dock_delay_hours",
        "asn_submitted",
        "label_compliant",
        "minutes_late",
    )
    return join_facts(claims, shipment_context, ["shipment_id"])


def deductions_enriched(
    claims: DataFrame, shipments: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Enrich staged claims with context, fault flags, dispute outcome, priority and root cause.

    Shipments are joined first to keep the dimensions' wide name columns out of the shuffle.
    """
    joined_df = join_dimensions(join_shipment_context(claims, shipments), dimensions)
    return joined_df.withColumns(
        {
            "retailer_caused": rules.retailer_caused(),
            "supplier_caused": rules.supplier_caused(),
            "dispute_outcome": rules.dispute_outcome(),
            "dispute_priority": rules.dispute_priority(),
            "root_cause_bucket": rules.root_cause_bucket(),
        }
    ).selectExpr(*ENRICHED_COLUMNS)
