"""Month-end close: a ledger of claims and revisions, and a balance roll-forward per retailer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.exact import to_cents, money_sum, round_if_needed
from claimlens.operators.joins import attach
from claimlens.operators.ordering import with_lag
from claimlens.operators.sizing import prepare_for_reuse
from claimlens.operators.stacking import union_by_name


def claim_ledger(raw_claims: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one row per ledger entry, with the ids of its source claim and revision.

    A claim is posted as new in the month of its deduction date. A revision is posted as an
    adjustment in its own month, along with a reversal of the previous revision or, if there is none,
    of all the claim's original rows. Revisions are deduplicated, and those with a null claim id are
    dropped.
    """
    claims = _convert_to_cents(raw_claims, "deduction_date")
    log = (
        _convert_to_cents(revisions, "revision_id", "revised_at")
        .dropna(subset="deduction_id")
        .distinct()
    )
    order = [F.asc_nulls_first("revised_at"), F.asc("revision_id")]
    log = prepare_for_reuse(
        with_lag(log, ["deduction_id"], order, "version", "replaced")
    )
    first_revisions = log.filter("isnull(replaced)").select(
        "deduction_id", "revision_id", "revised_at"
    )
    replaced_claims = attach(claims, first_revisions, ["deduction_id"], "inner")
    return union_by_name(
        [
            _build_ledger_entries(
                claims.withColumn("revision_id", F.lit(None).cast("long")),
                "deduction_date",
            ),
            _build_ledger_entries(log, "revised_at"),
            _build_ledger_entries(
                log.filter("isnotnull(replaced)"), "revised_at", "replaced", "-"
            ),
            _build_ledger_entries(replaced_claims, "revised_at", sign="-"),
        ]
    )


def balance_rollforward(ledger: DataFrame) -> DataFrame:
    """Roll each retailer's unrecovered balance forward over months with entries, null month first."""
    amount_columns = ("new_amount", "adjustment_amount", "recovered_amount")
    monthly_totals = ledger.groupBy("retailer_id", "month_start").agg(
        *(money_sum(name).alias(name) for name in amount_columns)
    )
    change_cents = (
        to_cents("new_amount")
        + to_cents("adjustment_amount")
        - to_cents("recovered_amount")
    )
    closing_cents = F.sum(change_cents).over(
        Window.partitionBy("retailer_id").orderBy("month_start")
    )
    return monthly_totals.select(
        "retailer_id",
        "month_start",
        ((closing_cents - change_cents) / 100).alias("opening_balance"),
        *amount_columns,
        (closing_cents / 100).alias("closing_balance"),
    )


def _convert_to_cents(df: DataFrame, *columns: str) -> DataFrame:
    amount_columns = ("deduction_amount", "recovered_amount")
    amounts = (
        F.zeroifnull(round_if_needed(name, 2)).alias(name) for name in amount_columns
    )
    return df.select(
        "deduction_id", *columns, F.struct("retailer_id", *amounts).alias("version")
    )


def _build_ledger_entries(
    df: DataFrame, date_column: str, version_column: str = "version", sign: str = "+"
) -> DataFrame:
    signed_amount = f"0 {sign} {version_column}.deduction_amount"
    return df.selectExpr(
        "deduction_id",
        "revision_id",
        f"{version_column}.retailer_id",
        f"trunc(date({date_column}), 'month') AS month_start",
        f"nvl2(revision_id, 0, {signed_amount}) AS new_amount",
        f"nvl2(revision_id, {signed_amount}, 0) AS adjustment_amount",
        f"0 {sign} {version_column}.recovered_amount AS recovered_amount",
    )
