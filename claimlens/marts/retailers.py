"""Retailer scorecard: deduction volume, invalid rate and recovery rate per retailer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.functions.exact import percent, ratio, round_half_up
from claimlens.marts.totals import claim_totals, roll_up
from claimlens.operators.joins import lookup_dimension
from claimlens.operators.ordering import ascending
from claimlens.sources.schemas import DOUBLE, LONG, STRING, build_schema

SCHEMA = build_schema(
    retailer_name=STRING,
    retailer_channel=STRING,
    deduction_aggressiveness=STRING,
    fiscal_quarter=STRING,
    total_deductions=LONG,
    invalid_deductions=LONG,
    disputed_deductions=LONG,
    gross_deduction_amt=DOUBLE,
    invalid_deduction_amt=DOUBLE,
    recovered_amt=DOUBLE,
    net_loss_amt=DOUBLE,
    invalid_rate_pct=DOUBLE,
    deduction_rate_pct=DOUBLE,
    recovery_rate_pct=DOUBLE,
    avg_resolution_days=DOUBLE,
    invalid_rate_qoq_pts=DOUBLE,
    deduction_amt_qoq_change=DOUBLE,
    leakage_score=DOUBLE,
)

RETAILER_KEYS = ("retailer_name", "retailer_channel", "deduction_aggressiveness")


def retailer_performance(
    claims: DataFrame,
    retailers: DataFrame,
    weights: Sequence[float] = rules.LEAKAGE_WEIGHTS,
) -> DataFrame:
    """Compute metrics per retailer and quarter, with changes from the retailer's previous row.

    The deduction rate's denominator is the sum of referenced invoices, counted once per claim. It
    is therefore not comparable with the executive rate, which divides by total revenue.
    """
    metrics_df = retailer_quarter_totals(claims, retailers).withColumns(
        {
            "total_deductions": F.col("claims"),
            "invalid_deductions": F.col("invalid_claims"),
            "disputed_deductions": F.col("disputed_claims"),
            "gross_deduction_amt": round_half_up("gross_sum"),
            "invalid_deduction_amt": round_half_up("invalid_sum"),
            "recovered_amt": round_half_up("zeroifnull(recovered_sum)"),
            "net_loss_amt": round_half_up("zeroifnull(net_loss_sum)"),
            "invalid_rate_pct": percent("invalid_claims", "claims", 1),
            "deduction_rate_pct": percent("gross_sum", "cited_invoice_sum", 2),
            "recovery_rate_pct": percent("zeroifnull(recovered_sum)", "invalid_sum", 1),
            "avg_resolution_days": ratio("dispute_days_sum", "settled_disputes", 0),
        }
    )
    retailer_window = Window.partitionBy("retailer_name").orderBy(
        *ascending("fiscal_quarter", "retailer_channel", "deduction_aggressiveness")
    )
    lagged_df = metrics_df.withColumns(
        {
            "previous_rate": F.lag("invalid_rate_pct").over(retailer_window),
            "previous_gross": F.lag("gross_sum").over(retailer_window),
        }
    )
    return lagged_df.withColumns(
        {
            "invalid_rate_qoq_pts": round_half_up(
                "invalid_rate_pct - previous_rate", 1
            ),
            "deduction_amt_qoq_change": round_half_up("gross_sum - previous_gross"),
            "leakage_score": rules.leakage_score(weights),
        }
    ).selectExpr(*SCHEMA.names)


def row_order() -> list[Column]:
    """Return the sort order: quarter ascending, then gross deductions descending."""
    return [
        *ascending("fiscal_quarter"),
        F.desc("gross_deduction_amt"),
        *ascending(*RETAILER_KEYS),
    ]


def retailer_quarter_totals(claims: DataFrame, retailers: DataFrame) -> DataFrame:
    """Aggregate claims by retailer and quarter.

    Retailers are keyed by name, channel and aggressiveness, so unmatched ids form a single group.
    """
    totals_by_id = claim_totals(claims, ["retailer_id", "fiscal_quarter"])
    retailer_dim = retailers.withColumnRenamed("channel", "retailer_channel")
    joined_df = lookup_dimension(
        totals_by_id, retailer_dim, "retailer_id", *RETAILER_KEYS
    ).drop("retailer_id")
    return roll_up(joined_df, [*RETAILER_KEYS, "fiscal_quarter"])
