"""Streaming aggregations, with partial aggregation before the shuffle and a state row per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import scores
from claimlens.functions.exact import count_where, money_sum, percent
from claimlens.functions.periods import period_start
from claimlens.marts import executive
from claimlens.models.staging import stage_deductions, stage_shipments
from claimlens.streaming.sinks import StreamingTable, start_overwrite_sink

SERIES_KEYS = ["retailer_id", "reason_code"]
BASELINE_WEEKS = 12


def quarterly_deductions(
    raw_claims: DataFrame, folder: str, interval: str | None = None
) -> StreamingTable:
    """Maintain unrounded claim totals per quarter. Late data can update any quarter."""
    totals = executive.quarterly_deductions(raw_claims).selectExpr(
        "fiscal_quarter",
        "claims AS total_deductions",
        "invalid_claims AS invalid_count",
        "disputed_claims AS disputed_count",
        "double(gross_sum) AS gross_deductions",
        "double(invalid_sum) AS invalid_deductions",
        "double(recovered_sum) AS recovered",
        "double(net_loss_sum) AS net_loss",
        "try_divide(double(dispute_days_sum), settled_disputes) AS avg_resolution_days",
    )
    return start_overwrite_sink(totals, folder, interval)


def warehouse_otif(
    raw_shipments: DataFrame, folder: str, interval: str | None = None
) -> StreamingTable:
    """Maintain delivery performance metrics by warehouse and week of arrival."""
    on_time_in_full = "on_time AND delivered_in_full"
    mean_delay = F.try_divide(
        money_sum("dock_delay_hours"), F.count("dock_delay_hours")
    )
    weekly_metrics = (
        stage_shipments(raw_shipments)
        .dropna(subset="arrival_dt")
        .groupBy("warehouse_id", period_start("arrival_dt", "week").alias("week_start"))
        .agg(
            F.count("*").alias("shipments"),
            count_where("NOT on_time").alias("late_shipments"),
            count_where("NOT delivered_in_full").alias("short_shipments"),
            count_where(on_time_in_full).alias("otif_shipments"),
            percent(f"count_if({on_time_in_full})", "count(*)").alias("otif_pct"),
            mean_delay.alias("avg_dock_delay_hrs"),
        )
    )
    return start_overwrite_sink(weekly_metrics, folder, interval)


def spike_alerts(
    raw_claims: DataFrame, folder: str, interval: str | None = None
) -> StreamingTable:
    """Maintain alerts for spikes in weekly claim counts by retailer and reason code.

    Alerts are recomputed from the weekly counts after each micro-batch, so late claims can trigger
    an alert, or raise a baseline and retract one.
    """
    weekly_counts = (
        stage_deductions(raw_claims)
        .dropna(subset=[*SERIES_KEYS, "deduction_date"])
        .groupBy(
            *SERIES_KEYS, period_start("deduction_date", "week").alias("week_start")
        )
        .agg(F.count("*").alias("claims"))
    )
    return start_overwrite_sink(weekly_counts, folder, interval, derive=weekly_spikes)


def weekly_spikes(
    weekly: DataFrame,
    weeks: int = BASELINE_WEEKS,
    threshold: float = scores.ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return the weeks whose claim count has a z-score of at least ``threshold``.

    The baseline is the preceding ``weeks`` calendar weeks. Weeks without claims count as 0 and do
    not affect the sums, so no gap filling is needed.
    """
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("day_no")
    baseline_window = series_window.rangeBetween(-7 * weeks, -7)
    variance = f"double({weeks} * squares - total * total) / {weeks * (weeks - 1)}"
    zscore = scores.zscore(
        F.expr("claims - baseline_mean"), F.expr(f"sqrt({variance})")
    )
    return (
        weekly.selectExpr(
            "*",
            "unix_date(week_start) AS day_no",
            "cast(claims AS decimal(15, 0)) AS exact_count",
        )
        .withColumns(
            {
                "first_day_no": F.min("day_no").over(series_window),
                "total": F.zeroifnull(F.sum("exact_count").over(baseline_window)),
                "squares": F.zeroifnull(
                    F.sum(F.expr("exact_count * exact_count")).over(baseline_window)
                ),
            }
        )
        .filter(f"day_no - first_day_no >= {7 * weeks}")
        .withColumn("baseline_mean", F.expr(f"double(total) / {weeks}"))
        .select(
            *SERIES_KEYS,
            "week_start",
            "claims",
            "baseline_mean",
            zscore.alias("count_zscore"),
        )
        .filter(F.col("count_zscore") >= threshold)
    )
