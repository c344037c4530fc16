"""Estimate future deductions, which lag their shipments by weeks or months.

Window functions run on data pre-aggregated to one row per ship month and lag.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.analysis.reporting_day import latest_business_day
from claimlens.functions.exact import to_cents, money_sum, percent
from claimlens.functions.periods import calendar_months_between
from claimlens.models.pairing import weighted_by_shipment
from claimlens.operators.stacking import union_by_name


def claim_lag_triangle(claims: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute cumulative deductions by ship month and lag, and their share of monthly revenue."""
    cumulative_window = Window.partitionBy("ship_month").orderBy("lag_months")
    return (
        _claims_by_lag(claims, shipments)
        .withColumn(
            "cumulative_amount",
            F.sum(to_cents("gross_amount")).over(cumulative_window) / 100,
        )
        .join(_monthly_revenue(shipments), "ship_month")
        .withColumn("cumulative_rate_pct", percent("cumulative_amount", "invoiced"))
        .drop("invoiced")
    )


def deduction_accruals(
    claims: DataFrame, shipments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute deductions to date and the accrual for future deductions per ship month.

    Uses the additive loss reserving method. Each lag's rate is the amount deducted at that lag
    divided by the revenue of all months that have reached it. A month's accrual is its revenue
    times the sum of the rates for its remaining lags. Ages are measured to the month of ``as_of``,
    which defaults to :func:`latest_business_day`. Claims after ``as_of`` are excluded.
    """
    as_of_date = F.lit(as_of or latest_business_day(claims)).cast("date")
    claims = claims.filter(F.col("deduction_date") <= as_of_date)
    monthly_revenue = (
        _monthly_revenue(shipments)
        .withColumn("today", as_of_date)
        .withColumn("age_months", calendar_months_between("ship_month", "today"))
    )
    # Use one sort key (age for months, lag for claims) so that both sums are running totals.
    revenue_and_claims = union_by_name(
        [monthly_revenue, _claims_by_lag(claims, shipments)]
    ).withColumn("position", F.coalesce("age_months", "lag_months"))
    descending_window = Window.orderBy(F.desc("position"))
    future_lags_window = descending_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        revenue_and_claims.withColumn(
            "rate",
            F.try_divide("gross_amount", F.sum("invoiced").over(descending_window)),
        )
        .withColumn("rate_ahead", F.sum("rate").over(future_lags_window))
        .groupBy("ship_month")
        .agg(
            F.max("age_months").alias("age_months"),
            money_sum("invoiced").alias("invoiced"),
            money_sum("gross_amount").alias("taken_amount"),
            F.expr("zeroifnull(sum(invoiced * rate_ahead)) AS accrual_amount"),
        )
        .withColumn("as_of", as_of_date)
    )


def _with_ship_month(shipments: DataFrame) -> DataFrame:
    return shipments.withColumnRenamed("ship_month_start", "ship_month").dropna(
        subset="ship_month"
    )


def _monthly_revenue(shipments: DataFrame) -> DataFrame:
    invoiced = money_sum("invoice_amount").alias("invoiced")
    return _with_ship_month(shipments).groupBy("ship_month").agg(invoiced)


def _claims_by_lag(claims: DataFrame, shipments: DataFrame) -> DataFrame:
    weighted_claims = weighted_by_shipment(
        claims.dropna(subset="deduction_date"),
        _with_ship_month(shipments),
        by=["ship_month"],
        how="inner",
    )
    lag = calendar_months_between("ship_month", "deduction_date").alias("lag_months")
    return weighted_claims.groupBy("ship_month", lag).agg(
        F.sum("weight").alias("claims"),
        money_sum("deduction_amount", times="weight").alias("gross_amount"),
    )
