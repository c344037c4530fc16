"""Backtest a rule that auto-disputes claims in categories where most past claims were invalid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.exact import count_where, money_sum

CATEGORY_KEYS = ("retailer_id", "reason_code")


def auto_dispute_backtest(
    claims: DataFrame, min_history: int = 20, min_invalid_pct: float = 75.0
) -> DataFrame:
    """Compute the amounts the rule would catch, miss and wrongly dispute per retailer and reason.

    A claim is selected if its retailer and reason had at least ``min_history`` claims of known
    validity on earlier days, of which at least ``min_invalid_pct`` percent were invalid. Claims on
    the same day have the same history, so the window runs over daily aggregates.
    """
    daily_totals = claims.groupBy(*CATEGORY_KEYS, "deduction_date").agg(
        F.count("*").alias("claims"),
        F.count("is_valid").alias("judged"),
        count_where("NOT is_valid").alias("invalid"),
        money_sum("deduction_amount").alias("amount"),
        money_sum("deduction_amount", where="is_valid").alias("valid_amount"),
        money_sum("deduction_amount", where="NOT is_valid").alias("invalid_amount"),
        money_sum("deduction_amount", where="NOT (is_valid OR is_disputed)").alias(
            "open_amount"
        ),
    )
    history_window = (
        Window.partitionBy(*CATEGORY_KEYS)
        .orderBy(F.asc_nulls_last("deduction_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reviewed_count, invalid_count = (
        F.zeroifnull(F.sum(name).over(history_window)) for name in ("judged", "invalid")
    )
    keys_not_null = F.expr(
        " AND ".join(f"isnotnull({key})" for key in (*CATEGORY_KEYS, "deduction_date"))
    )
    # A SQL literal is parsed as a decimal, which keeps the percentage comparison exact.
    meets_threshold = (
        100 * invalid_count >= F.expr(str(float(min_invalid_pct))) * reviewed_count
    )
    return (
        daily_totals.withColumn(
            "picked", keys_not_null & (reviewed_count >= min_history) & meets_threshold
        )
        .groupBy(*CATEGORY_KEYS)
        .agg(
            F.sum("claims").alias("claims"),
            F.expr("sum(if(picked, claims, 0)) AS picked_claims"),
            money_sum("amount", where="picked").alias("picked_amount"),
            money_sum("invalid_amount", where="picked").alias("caught_amount"),
            money_sum("open_amount", where="picked").alias("newly_disputed_amount"),
            money_sum("valid_amount", where="picked").alias("wrong_amount"),
            money_sum("invalid_amount", where="NOT picked").alias("missed_amount"),
            F.expr("min(if(picked, deduction_date, NULL)) AS first_picked"),
        )
    )
