"""Enrich claims with the information available at deduction time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.operators.joins import attach, lookup_dimension

DELIVERY_FLAGS = ("on_time", "delivered_in_full", "asn_submitted", "label_compliant")


def with_evidence(
    claims: DataFrame, shipments: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Join retailer and delivery attributes to claims without duplicating or dropping rows.

    If a shipment has multiple records, a failure in any of them counts as a failure.
    """
    deliveries = shipments.groupBy("shipment_id").agg(
        *(F.bool_and(flag).alias(flag) for flag in DELIVERY_FLAGS),
        F.min("fill_rate").alias("fill_rate"),
        F.max("dock_delay_hours").alias("dock_delay_hours"),
        F.expr("date(min(appointment_dt)) AS appointment_day"),
        F.lit(True).alias("has_shipment"),
    )
    enriched_df = attach(claims, deliveries, ["shipment_id"]).withColumns(
        {
            "has_shipment": F.expr("has_shipment IS TRUE"),
            "evidence_valid": rules.evidence_valid(),
            "congested": F.expr(rules.dock_congested()),
            "days_after": F.datediff("deduction_date", "appointment_day"),
        }
    )
    return lookup_dimension(
        enriched_df,
        retailers,
        "retailer_id",
        "retailer_name",
        "deduction_aggressiveness",
    )
