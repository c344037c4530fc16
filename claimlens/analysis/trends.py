"""Deduction time series. Claims are aggregated by period first, which bounds each series' size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import scores
from claimlens.functions.exact import to_cents, count_where, money_sum, percent

SERIES_KEYS = ["retailer_id", "reason_code"]
ROLLING_DAYS = 28


def trailing_anomalies(
    claims: DataFrame,
    lookback_months: int = 12,
    min_history_months: int = 6,
    threshold: float = scores.ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compute monthly z-scores per retailer and reason against preceding months with claims.

    A spike cannot inflate its own baseline, and later months never change a score.
    """
    history_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("fiscal_month")
        .rowsBetween(-lookback_months, -1)
    )

    def trailing_zscore(column: str) -> Column:
        deviation = F.col(column) - F.avg(column).over(history_window)
        has_min_history = F.col("history_months") >= min_history_months
        return F.when(
            has_min_history,
            scores.zscore(deviation, scores.sample_stddev(column, history_window)),
        )

    return (
        _period_totals(claims, [*SERIES_KEYS, "fiscal_month"])
        .withColumn("history_months", F.count("*").over(history_window).cast("int"))
        .withColumns(
            {
                "count_zscore": trailing_zscore("claims"),
                "amount_zscore": trailing_zscore("gross_amount"),
            }
        )
        .withColumn("anomaly_direction", scores.anomaly_direction(threshold))
    )


def rolling_deductions(claims: DataFrame) -> DataFrame:
    """Compute rolling 28-day totals for every day from a retailer's first claim to its last."""
    retailer_window = Window.partitionBy("retailer_id").orderBy("day")
    active_days = (
        claims.dropna(subset=["retailer_id", "deduction_date"])
        .groupBy("retailer_id", F.col("deduction_date").alias("day"))
        .agg(
            F.struct(
                F.count("*").alias("claims"),
                count_where("NOT is_valid").alias("invalid"),
                money_sum("deduction_amount").alias("gross_amount"),
            ).alias("totals")
        )
    )
    # Fill date gaps: each active day also emits the days without claims that follow it.
    all_days = (
        active_days.withColumn(
            "until", F.coalesce(F.lead("day").over(retailer_window) - 1, "day")
        )
        .selectExpr(
            "retailer_id", "totals", "posexplode(sequence(day, until)) AS (gap, day)"
        )
        .withColumn("totals", F.expr("if(gap = 0, totals, NULL)"))
        .select("retailer_id", "day", "totals.*")
        .fillna(0)
    )
    rolling_window = retailer_window.rowsBetween(1 - ROLLING_DAYS, 0)
    return (
        all_days.withColumns(
            {
                "claims_28d": F.sum("claims").over(rolling_window),
                "gross_28d": F.sum(to_cents("gross_amount")).over(rolling_window) / 100,
                "invalid": F.sum("invalid").over(rolling_window),
            }
        )
        .withColumn("invalid_rate_28d_pct", percent("invalid", "claims_28d"))
        .drop("invalid")
    )


def clipped_baselines(
    claims: DataFrame, threshold: float = scores.ANOMALY_THRESHOLD
) -> DataFrame:
    """Estimate the baseline quarterly amount per retailer and reason using sigma clipping.

    Each iteration drops all quarters with an absolute z-score of at least ``threshold`` and refits,
    until convergence. Each series is a small array, so all iterations run in a single expression.
    """

    def compute_stats(values: Column, iterations: Column) -> Column:
        count = F.size(values)
        mean = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / count
        sum_of_squares = F.aggregate(
            values, F.lit(0.0), lambda acc, x: acc + (x - mean) ** 2
        )
        stddev = F.sqrt(F.try_divide(sum_of_squares, count - 1))
        return F.struct(
            values.alias("kept"),
            iterations.alias("passes"),
            mean.alias("mean"),
            stddev.alias("spread"),
        )

    def clip_outliers(stats: Column, _: Column) -> Column:
        inliers = F.filter(
            stats["kept"],
            lambda x: scores.zscore(F.abs(x - stats["mean"]), stats["spread"])
            < threshold,
        )
        should_refit = F.size(inliers).between(1, F.size(stats["kept"]) - 1)
        return F.when(
            should_refit, compute_stats(inliers, stats["passes"] + 1)
        ).otherwise(stats)

    # Each iteration before convergence removes a point, so one iteration per point is enough.
    return (
        _period_totals(claims, [*SERIES_KEYS, "fiscal_quarter"])
        .groupBy(*SERIES_KEYS)
        .agg(F.sort_array(F.collect_list(to_cents("gross_amount"))).alias("points"))
        .withColumn(
            "fit",
            F.aggregate(
                "points", compute_stats(F.col("points"), F.lit(0)), clip_outliers
            ),
        )
        .selectExpr(
            *SERIES_KEYS,
            "size(points) AS quarters",
            "size(fit.kept) AS kept_quarters",
            "fit.passes AS rounds",
            "fit.mean / 100 AS baseline_amount",
            "fit.spread / 100 AS baseline_sd",
        )
    )


def _period_totals(claims: DataFrame, keys: list[str]) -> DataFrame:
    return (
        claims.groupBy(*keys)
        .agg(
            F.count("*").alias("claims"),
            money_sum("deduction_amount").alias("gross_amount"),
        )
        .dropna(subset=keys)
    )
