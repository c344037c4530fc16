"""Forecast next quarter's deductions per retailer.

A single retailer's quarterly history is too short and noisy to estimate seasonality, so the
forecast is top-down: seasonality and growth come from the total across retailers, and each retailer
is allocated a share of that total. The share is its recent fraction of the claim count times its
relative average claim size. Counts respond quickly to changes in behaviour, while average sizes
need the full history to stabilize.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.exact import money_sum
from claimlens.functions.periods import quarter_label, quarter_number
from claimlens.sources.storage import checkpoint

# Per-quarter exponential decay factor for weighting a retailer's share of the claim count.
DECAY = 0.7


def forecast_deductions(claims: DataFrame) -> DataFrame:
    """Return a ``backtest`` of the latest quarter and a ``forecast`` of the next, per retailer.

    Each uses only the quarters before its target, so the backtest indicates the expected accuracy.
    """
    retailer_totals = checkpoint(
        claims.groupBy("retailer_id", "fiscal_quarter")
        .agg(
            F.count("*").alias("claims"), money_sum("deduction_amount").alias("amount")
        )
        .withColumn("quarter", quarter_number("fiscal_quarter"))
        .drop("fiscal_quarter")
        .dropna()
    )
    history = _build_quarterly_history(retailer_totals)
    prior_quarters = history.filter("age > 0")
    recency = F.when(F.col("age") > 0, F.pow(F.lit(DECAY), "age"))
    weight = F.try_divide(recency, F.sum(recency).over(Window.partitionBy("kind")))
    overall_avg_size = prior_quarters.groupBy("kind").agg(
        F.expr("sum(total) / sum(all_claims) AS usual_size")
    )
    forecast_inputs = history.withColumn("weight", weight).join(
        _expected_totals(prior_quarters).join(overall_avg_size, "kind"), "kind", "left"
    )

    count_share = F.expr("sum(claims / all_claims * weight)")
    avg_size = F.expr(
        "sum(amount) FILTER (WHERE age > 0) / sum(claims) FILTER (WHERE age > 0)"
    )
    amount_share = count_share * F.try_divide(avg_size, F.max("usual_size"))
    return (
        retailer_totals.join(forecast_inputs, "quarter")
        .groupBy("retailer_id", "kind", quarter_label("target").alias("fiscal_quarter"))
        .agg(
            F.expr(
                "if(kind = 'backtest', sum(if(age = 0, amount, 0)), NULL) AS actual_amount"
            ),
            F.zeroifnull(amount_share * F.max("expected_total")).alias(
                "forecast_amount"
            ),
        )
    )


def _build_quarterly_history(retailer_totals: DataFrame) -> DataFrame:
    """Return quarterly totals, repeated per target quarter with their ``age`` relative to it."""
    prior_year_window = Window.orderBy("quarter").rangeBetween(-4, -4)
    return (
        retailer_totals.groupBy("quarter")
        .agg(F.sum("claims").alias("all_claims"), money_sum("amount").alias("total"))
        .withColumn(
            "yearly_growth",
            F.try_divide("total", F.sum("total").over(prior_year_window)),
        )
        .withColumn("latest", F.max("quarter").over(Window.partitionBy()))
        .selectExpr(
            "*",
            "stack(2, 'backtest', latest, 'forecast', latest + 1) AS (kind, target)",
        )
        .withColumn("age", F.expr("target - quarter"))
    )


def _expected_totals(prior_quarters: DataFrame) -> DataFrame:
    """Estimate the total across all retailers for each target quarter.

    The same quarter of each prior year gives one estimate and the trailing year's level another,
    all projected at the median growth rate. Taking their median is robust to outlier quarters.
    """
    growth = F.coalesce(
        F.median("yearly_growth").over(Window.partitionBy("kind")), F.lit(1.0)
    )
    projected_df = prior_quarters.withColumn(
        "estimate", F.col("total") * F.pow(growth, F.col("age") / 4)
    )
    seasonal_estimates = projected_df.filter("age % 4 = 0").select("kind", "estimate")
    level_estimates = (
        projected_df.filter("age <= 4")
        .groupBy("kind")
        .agg(F.median("estimate").alias("estimate"))
    )
    estimates = seasonal_estimates.unionByName(level_estimates)
    return estimates.groupBy("kind").agg(F.median("estimate").alias("expected_total"))
