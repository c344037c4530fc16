"""Staging models that apply row-level cleaning to the raw fact tables for all downstream models.

Duplicate rows and ids are preserved. Booked fiscal labels are copied and never derived from a date,
because a claim is booked in the period of its shipment.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.exact import round_if_needed
from claimlens.functions.periods import minutes_between, period_start
from claimlens.functions.text import normalize_code, strip_spaces
from claimlens.sources import schemas

STAGED_CLAIM_COLUMNS = (
    "deduction_id",
    "shipment_id",
    "retailer_id",
    "warehouse_id",
    "sku_id",
    "carrier_id",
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
    "month_start",
    "quarter_start",
    "_loaded_at",
)

STAGED_SHIPMENT_COLUMNS = (
    "shipment_id",
    "retailer_id",
    "warehouse_id",
    "carrier_id",
    "sku_id",
    "appointment_dt",
    "arrival_dt",
    "minutes_late",
    "on_time",
    "cases_ordered",
    "cases_shipped",
    "cases_received",
    "shortage_cases",
    "invoice_amount",
    "fill_rate",
    "fill_rate_pct",
    "delivered_in_full",
    "asn_submitted",
    "label_compliant",
    "asn_hours_before_arrival",
    "dock_delay_hours",
    "fiscal_quarter",
    "fiscal_month",
    "ship_month_start",
    "ship_quarter_start",
    "_loaded_at",
)


def filter_valid_deductions(claims: DataFrame) -> DataFrame:
    """Keep claims with a non-null id and a positive deduction amount."""
    return claims.filter("isnotnull(deduction_id) AND deduction_amount > 0")


def filter_valid_shipments(shipments: DataFrame) -> DataFrame:
    """Keep shipments with a non-null id."""
    return shipments.filter("isnotnull(shipment_id)")


def cleaned_claim_columns() -> dict[str, Column]:
    """Return expressions for the claim columns that staging cleans or derives.

    A null recovered amount or net loss means that none was booked, and defaults to 0.
    """
    return {
        "reason_code": normalize_code("reason_code"),
        "reason_description": strip_spaces("reason_description"),
        "deduction_amount": round_if_needed("deduction_amount", 2),
        "invoice_amount": round_if_needed("invoice_amount", 2),
        "deduction_pct": round_if_needed("deduction_pct", 4),
        "recovered_amount": round_if_needed("zeroifnull(recovered_amount)", 2),
        "net_loss": round_if_needed("zeroifnull(net_loss)", 2),
        "is_invalid": F.expr("NOT is_valid"),
        "resolution_days": F.expr("int(rint(resolution_days))"),
        "month_start": period_start("deduction_date", "month"),
        "quarter_start": period_start("deduction_date", "quarter"),
    }


def stage_deductions(raw_df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Filter claims, normalize reason codes, round amounts to cents and add calendar periods."""
    cleaned_columns = {
        **cleaned_claim_columns(),
        "_loaded_at": _load_timestamp(loaded_at),
    }
    typed_df = schemas.conform_to_schema(raw_df, schemas.DEDUCTIONS)
    return (
        filter_valid_deductions(typed_df)
        .withColumns(cleaned_columns)
        .selectExpr(*STAGED_CLAIM_COLUMNS)
    )


def stage_shipments(raw_df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Filter shipments and add lateness, shortage and calendar period columns.

    ``minutes_late`` is negative for an early arrival, and ``shortage_cases`` for an over-delivery.
    """
    cleaned_columns = {
        "minutes_late": minutes_between("appointment_dt", "arrival_dt"),
        "shortage_cases": F.expr("cases_ordered - cases_received"),
        "invoice_amount": round_if_needed("invoice_amount", 2),
        "fill_rate": round_if_needed("fill_rate", 4),
        "dock_delay_hours": round_if_needed("dock_delay_hours", 2),
        "ship_month_start": period_start("appointment_dt", "month"),
        "ship_quarter_start": period_start("appointment_dt", "quarter"),
        "_loaded_at": _load_timestamp(loaded_at),
    }
    typed_df = schemas.conform_to_schema(raw_df, schemas.SHIPMENTS)
    return (
        filter_valid_shipments(typed_df)
        .withColumns(cleaned_columns)
        .withColumn("fill_rate_pct", F.expr("rint(fill_rate * 10000) / 100"))
        .selectExpr(*STAGED_SHIPMENT_COLUMNS)
    )


def _load_timestamp(loaded_at: datetime | None) -> Column:
    return F.current_timestamp() if loaded_at is None else F.lit(loaded_at)
