"""Audits of staged shipments that check reported values against timestamps and case counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import periods
from claimlens.functions.exact import round_half_up
from claimlens.functions.rules import contradicts


def fiscal_labels(shipments: DataFrame) -> DataFrame:
    """Return shipments whose fiscal period is missing or does not match their appointment date."""
    return shipments.select(
        "shipment_id",
        "appointment_dt",
        "invoice_amount",
        "fiscal_quarter",
        "fiscal_month",
        periods.fiscal_quarter("appointment_dt").alias("derived_quarter"),
        periods.fiscal_month("appointment_dt").alias("derived_month"),
    ).filter(
        contradicts("derived_quarter", "fiscal_quarter")
        | contradicts("derived_month", "fiscal_month")
    )


def delivery_flags(shipments: DataFrame) -> DataFrame:
    """Return shipments whose on-time flag, fill rate or in-full flag is incorrect or missing.

    The on-time check has no grace period, and an over-delivery counts as in full.
    """
    return shipments.select(
        "shipment_id",
        "on_time",
        F.expr("arrival_dt <= appointment_dt AS derived_on_time"),
        "fill_rate",
        round_half_up("try_divide(cases_received, cases_ordered)", 4).alias(
            "derived_fill_rate"
        ),
        "delivered_in_full",
        F.expr("cases_received >= cases_ordered AS derived_in_full"),
    ).filter(
        contradicts("derived_on_time", "on_time")
        | contradicts("derived_fill_rate", "fill_rate")
        | contradicts("derived_in_full", "delivered_in_full")
    )
