"""Determine the default as-of date for reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A business day has at least MIN_PRIOR_DAYS other claim dates in the preceding LOOKBACK_DAYS.
MIN_PRIOR_DAYS = 2
LOOKBACK_DAYS = 14


def latest_business_day(claims: DataFrame) -> date | None:
    """Return the latest claim date, ignoring isolated outliers such as a mistyped year.

    Falls back to the maximum date if all dates are isolated. Returns None if no claim has a date.
    """
    # The unpartitioned window holds only one row per calendar day.
    gap_days = F.datediff(
        "day", F.lag("day", MIN_PRIOR_DAYS).over(Window.orderBy("day"))
    )
    claim_dates = (
        claims.selectExpr("deduction_date AS day")
        .dropna()
        .distinct()
        .withColumn("gap", gap_days)
    )
    business_day = F.when(F.col("gap") <= LOOKBACK_DAYS, F.col("day"))
    return claim_dates.agg(F.coalesce(F.max(business_day), F.max("day"))).first()[0]
