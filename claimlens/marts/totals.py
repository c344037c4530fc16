"""Additive measures shared by all five marts.

Every measure is a count or an exact sum, so totals can be re-aggregated: from ids to names, from
stored quarters to a mart, or across streaming batches. Means and rates are derived last. Spark
prunes the measures that a mart does not use, along with their source columns.

Any mart that accepts claims or shipments also accepts them pre-aggregated at a finer grain. This
lets several marts share a single scan of the fact tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.exact import count_where, exact_sum

# The finest grains that any mart needs.
CLAIM_GRAIN = (
    "fiscal_quarter",
    "retailer_id",
    "warehouse_id",
    "reason_code",
    "reason_description",
)
SHIPMENT_GRAIN = ("fiscal_quarter", "warehouse_id")

# No mart breaks down retailers or reasons by warehouse, so each can be built from one of these
# grains. Their cardinalities add, whereas in CLAIM_GRAIN they multiply.
MART_GRAINS = {
    "reason": ("fiscal_quarter", "retailer_id", "reason_code", "reason_description"),
    "warehouse": ("fiscal_quarter", "warehouse_id"),
}

# Count measures map to a filter condition; sum measures map to (column, filter condition).
CLAIM_COUNTS = {
    "claims": "true",
    "invalid_claims": "NOT is_valid",
    "disputed_claims": "is_disputed",
    "priced_claims": "isnotnull(deduction_amount)",
    "settled_disputes": "is_disputed AND isnotnull(resolution_days)",
}
CLAIM_SUMS = {
    "gross_sum": ("deduction_amount", "true"),
    "invalid_sum": ("deduction_amount", "NOT is_valid"),
    "recovered_sum": ("recovered_amount", "true"),
    "net_loss_sum": ("net_loss", "true"),
    "cited_invoice_sum": ("invoice_amount", "true"),
    "dispute_days_sum": ("resolution_days", "is_disputed"),
}
SHIPMENT_COUNTS = {
    "total_shipments": "true",
    "late_shipments": "NOT on_time",
    "short_shipments": "NOT delivered_in_full",
    "missing_asn": "NOT asn_submitted",
    "label_violations": "NOT label_compliant",
    "known_fill_rates": "isnotnull(fill_rate)",
    "known_dock_delays": "isnotnull(dock_delay_hours)",
}
SHIPMENT_SUMS = {
    "invoiced_sum": ("invoice_amount", "true"),
    "fill_rate_sum": ("fill_rate", "true"),
    "dock_delay_sum": ("dock_delay_hours", "true"),
}


def claim_totals(claims: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate claims, or finer-grained claim totals, by ``keys``. A sum of no values is null."""
    return _totals(claims, keys, claim_measures())


def claim_totals_by_grain(claims: DataFrame) -> DataFrame:
    """Compute :func:`claim_totals` for all ``MART_GRAINS`` in one pass, tagged by ``grain``.

    Key columns that are not part of a row's grain are null.
    """

    def null_unless_in_grain(key: str) -> Column:
        grains = [grain for grain, keys in MART_GRAINS.items() if key in keys]
        return F.when(F.col("grain").isin(grains), F.col(key))

    exploded_df = claims.withColumn("grain", F.explode(F.lit(list(MART_GRAINS))))
    keyed_df = exploded_df.withColumns(
        {key: null_unless_in_grain(key) for key in CLAIM_GRAIN}
    )
    return claim_totals(keyed_df, ["grain", *CLAIM_GRAIN])


def shipment_totals(shipments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate shipments, or finer-grained totals, by ``keys``. Null flags are not failures."""
    return _totals(shipments, keys, _build_measures(SHIPMENT_COUNTS, SHIPMENT_SUMS))


def claim_measures() -> dict[str, Column]:
    """Return the aggregate expressions for :func:`claim_totals`, keyed by measure name."""
    return _build_measures(CLAIM_COUNTS, CLAIM_SUMS)


def roll_up(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate totals by ``keys``. Every other column must be an additive measure."""
    measures = [name for name in totals.columns if name not in keys]
    return totals.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in measures)
    )


def _build_measures(
    counts: dict[str, str], sums: dict[str, tuple[str, str]]
) -> dict[str, Column]:
    count_exprs = {name: count_where(condition) for name, condition in counts.items()}
    return count_exprs | {name: exact_sum(*sum_args) for name, sum_args in sums.items()}


def _totals(
    df: DataFrame, keys: Sequence[str], measures: dict[str, Column]
) -> DataFrame:
    if measures.keys() <= set(df.columns):
        return roll_up(df.selectExpr(*keys, *measures), keys)
    return df.groupBy(*keys).agg(*(expr.alias(name) for name, expr in measures.items()))
