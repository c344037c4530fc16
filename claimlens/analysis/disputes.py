"""Dispute prioritization, claim aging, expected recovery and historical dispute performance."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.analysis.reporting_day import latest_business_day
from claimlens.functions import rules
from claimlens.functions.exact import to_cents, count_where, money_sum, percent
from claimlens.operators.joins import lookup_dimension
from claimlens.operators.ordering import ascending, running_totals
from claimlens.operators.sizing import prepare_for_reuse

IS_HIGH_VALUE = f"deduction_amount > {rules.HIGH_VALUE_AMOUNT}"

# Inclusive upper bounds of the age bands, in days.
AGE_BANDS = (30, 60, 90, 180, 365)
URGENT_DAYS = 14


def dispute_queue(claims: DataFrame) -> DataFrame:
    """Rank all invalid, undisputed claims per retailer, largest first and then oldest first.

    Resent claims are deduplicated. The data can be heavily skewed toward one retailer, so row
    numbers and running totals are computed in chunks.
    """
    return running_totals(
        _get_open_claims(claims),
        keys=["retailer_id"],
        order=[
            F.desc("deduction_amount"),
            *ascending("deduction_date", "deduction_id"),
        ],
        amounts={"place": F.lit(1), "cents_so_far": to_cents("deduction_amount")},
    ).select(
        "retailer_id",
        "place",
        "deduction_id",
        "deduction_date",
        "deduction_amount",
        rules.priority_by_amount().alias("dispute_priority"),
        F.expr(IS_HIGH_VALUE).alias("high_value"),
        F.expr("cents_so_far / 100 AS cumulative_amount"),
    )


def open_claim_aging(
    claims: DataFrame, terms: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Aggregate open claims by retailer and age band to track dispute deadlines.

    Age is measured to ``as_of``, which defaults to :func:`latest_business_day`. Later claims are
    excluded. A claim has lapsed once its age exceeds the retailer's dispute window in ``terms``,
    and is urgent in the window's last ``URGENT_DAYS``. With a null window or date it is neither.
    """
    as_of_date = F.lit(as_of or latest_business_day(claims)).cast("date")
    is_urgent = f"dispute_window_days - age BETWEEN 0 AND {URGENT_DAYS - 1}"
    age_band = F.when(F.isnull("age"), "undated")
    for max_days in AGE_BANDS:
        age_band = age_band.when(F.col("age") <= max_days, f"up to {max_days} days")
    return (
        lookup_dimension(
            _get_open_claims(claims), terms, "retailer_id", "dispute_window_days"
        )
        .withColumn("age", F.datediff(as_of_date, "deduction_date"))
        .filter("zeroifnull(age) >= 0")
        .groupBy("retailer_id", age_band.otherwise("older").alias("age_band"))
        .agg(
            F.count("*").alias("open_claims"),
            money_sum("deduction_amount").alias("open_amount"),
            money_sum("deduction_amount", where=IS_HIGH_VALUE).alias(
                "high_value_amount"
            ),
            money_sum("deduction_amount", where=is_urgent).alias("urgent_amount"),
            money_sum("deduction_amount", where="age > dispute_window_days").alias(
                "lapsed_amount"
            ),
            F.max("age").alias("oldest_days"),
        )
        .withColumn("as_of", as_of_date)
    )


def recovery_opportunity(claims: DataFrame) -> DataFrame:
    """Estimate the recovery from disputing open invalid claims, per retailer and reason.

    Uses each group's historical recovery rate, or the overall rate if it has no past disputes.
    """
    group_totals = prepare_for_reuse(
        claims.filter("NOT is_valid")
        .groupBy("retailer_id", "reason_code")
        .agg(
            count_where("NOT is_disputed").alias("open_claims"),
            money_sum("deduction_amount", where="NOT is_disputed").alias("open_amount"),
            money_sum("deduction_amount", where="is_disputed").alias("disputed"),
            money_sum("recovered_amount", where="is_disputed").alias("recovered"),
        )
    )
    overall_rate = group_totals.agg(
        F.try_divide(money_sum("recovered"), money_sum("disputed"))
    ).scalar()
    return (
        group_totals.filter("open_claims > 0")
        .select(
            "retailer_id",
            "reason_code",
            "open_claims",
            "open_amount",
            F.coalesce(F.try_divide("recovered", "disputed"), overall_rate).alias(
                "recovery_yield"
            ),
            F.expr("if(disputed = 0, 'overall', 'own') AS yield_basis"),
        )
        .withColumn("expected_recovery", F.expr("open_amount * recovery_yield"))
    )


def dispute_performance(claims: DataFrame) -> DataFrame:
    """Compute dispute win rates, amounts and resolution times per retailer and priority.

    Percentiles are exact. They are computed from a histogram of whole days, so no task has to
    hold a group's individual durations in memory.
    """
    duration_histogram = (
        claims.filter("is_disputed")
        .withColumns(
            {
                "dispute_priority": rules.dispute_priority(),
                "outcome": rules.dispute_outcome(),
            }
        )
        .groupBy("retailer_id", "dispute_priority", "resolution_days")
        .agg(
            F.count("*").alias("disputes"),
            count_where("outcome = 'won'").alias("won"),
            count_where("outcome = 'lost'").alias("lost"),
            money_sum("deduction_amount").alias("disputed_amount"),
            money_sum("recovered_amount").alias("recovered_amount"),
        )
    )
    return duration_histogram.groupBy("retailer_id", "dispute_priority").agg(
        *(F.sum(name).alias(name) for name in ("disputes", "won", "lost")),
        percent("sum(won)", "sum(disputes)").alias("win_rate_pct"),
        *(
            money_sum(name).alias(name)
            for name in ("disputed_amount", "recovered_amount")
        ),
        F.expr("percentile(resolution_days, 0.5, disputes) AS median_days"),
        F.expr("percentile(resolution_days, 0.9, disputes) AS p90_days"),
    )


def _get_open_claims(claims: DataFrame) -> DataFrame:
    queue_columns = (
        "retailer_id",
        "deduction_id",
        "deduction_date",
        "deduction_amount",
    )
    return claims.filter(rules.awaits_dispute()).select(*queue_columns).distinct()
