"""Executive KPIs: quarterly revenue leakage, recovery opportunity and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.functions.exact import count_where, percent, ratio, round_half_up
from claimlens.marts.totals import claim_totals, shipment_totals
from claimlens.operators.ordering import ascending
from claimlens.sources.schemas import DOUBLE, LONG, STRING, build_schema

SCHEMA = build_schema(
    fiscal_quarter=STRING,
    total_shipments=LONG,
    total_deductions=LONG,
    invalid_count=LONG,
    total_invoiced=DOUBLE,
    gross_deductions=DOUBLE,
    invalid_deductions=DOUBLE,
    recovered=DOUBLE,
    net_loss=DOUBLE,
    unrecovered_opportunity=DOUBLE,
    invalid_rate_pct=DOUBLE,
    deduction_rate_pct=DOUBLE,
    recovery_rate_pct=DOUBLE,
    avg_resolution_days=DOUBLE,
    deduction_qoq_change=DOUBLE,
    invalid_rate_qoq_pts=DOUBLE,
    deduction_rate_qoq_pts=DOUBLE,
    trend_direction=STRING,
)


def executive_kpis(claims: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute deduction KPIs against invoiced revenue, with one row per quarter that has claims."""
    quarterly_totals = join_quarter_revenue(
        quarterly_deductions(claims), quarterly_revenue(shipments)
    )
    return kpis_from_totals(quarterly_totals)


def row_order() -> list[Column]:
    """Return the sort order: fiscal quarter ascending."""
    return ascending("fiscal_quarter")


def quarterly_deductions(claims: DataFrame) -> DataFrame:
    """Aggregate claims by quarter."""
    return claim_totals(claims, ["fiscal_quarter"])


def quarterly_revenue(shipments: DataFrame) -> DataFrame:
    """Aggregate shipment counts and invoiced revenue by quarter."""
    totals = shipment_totals(shipments, ["fiscal_quarter"])
    return totals.select("fiscal_quarter", "total_shipments", "invoiced_sum")


def join_quarter_revenue(deductions: DataFrame, revenue: DataFrame) -> DataFrame:
    """Left join revenue onto quarterly claim totals. A null quarter gets null revenue."""
    return deductions.join(revenue, "fiscal_quarter", "left")


def kpis_from_totals(quarterly_totals: DataFrame) -> DataFrame:
    """Build the mart from the output of :func:`join_quarter_revenue`."""
    metrics_df = quarterly_totals.withColumns(
        {
            "total_deductions": F.col("claims"),
            "invalid_count": F.col("invalid_claims"),
            "total_invoiced": round_half_up("invoiced_sum"),
            "gross_deductions": round_half_up("gross_sum"),
            "invalid_deductions": round_half_up("invalid_sum"),
            "recovered": round_half_up("recovered_sum"),
            "net_loss": round_half_up("net_loss_sum"),
            "unrecovered_opportunity": rules.unrecovered_opportunity(
                "invalid_sum", "recovered_sum"
            ),
            "invalid_rate_pct": percent("invalid_claims", "claims", 1),
            "deduction_rate_pct": percent("gross_sum", "invoiced_sum", 2),
            "recovery_rate_pct": percent("recovered_sum", "invalid_sum", 1),
            "avg_resolution_days": ratio("dispute_days_sum", "settled_disputes", 0),
        }
    )
    qoq_columns = {
        "deduction_qoq_change": _qoq_change("gross_deductions", 0),
        "invalid_rate_qoq_pts": _qoq_change("invalid_rate_pct", 1),
        "deduction_rate_qoq_pts": _qoq_change("deduction_rate_pct", 2),
    }
    return (
        metrics_df.withColumns(qoq_columns)
        .withColumn("trend_direction", rules.trend_direction("deduction_qoq_change"))
        .selectExpr(*SCHEMA.names)
    )


def shipments_with_deductions(claims: DataFrame) -> DataFrame:
    """Count the distinct shipment ids in each quarter's claims, including placeholder ids."""
    return claims.groupBy("fiscal_quarter").agg(
        F.count_distinct("shipment_id").alias("shipments_with_deductions"),
        F.count("*").alias("total_deductions"),
        count_where("is_disputed").alias("disputed_count"),
    )


def _qoq_change(column: str, scale: int) -> Column:
    # The unpartitioned window holds only one row per quarter. With no prior value, the change is 0.
    previous = F.coalesce(F.lag(column).over(Window.orderBy(*row_order())), column)
    return F.round(F.col(column) - previous, scale)
