"""Z-scores and the anomaly labels derived from them."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Minimum absolute z-score at which a value is flagged as an anomaly.
ANOMALY_THRESHOLD = 2.0


def sample_stddev(column: str, window: WindowSpec | None = None) -> Column:
    """Return the sample standard deviation of a group or window, exactly 0 for constant values."""
    stddev, min_value, max_value = (
        agg_func(column).over(window) if window else agg_func(column)
        for agg_func in (F.stddev_samp, F.min, F.max)
    )
    return stddev * (min_value < max_value).cast("double")


def zscore(deviation: Column, stddev: Column) -> Column:
    """Return the z-score rounded to two decimal places, or 0 where undefined.

    Short series of small counts often produce exact rounding ties, such as 1.125. Rounding to nine
    places first removes the floating-point noise that would otherwise decide those ties.
    """
    return F.zeroifnull(F.round(F.round(F.try_divide(deviation, stddev), 9), 2))


def abs_score(score: str) -> Column:
    """Return the absolute value of a score, treating null as 0."""
    return F.expr(f"abs(zeroifnull({score}))")


def anomaly_direction(threshold: float = ANOMALY_THRESHOLD) -> Column:
    """Label count and amount z-scores as ``spike``, ``drop`` or ``normal``, in that precedence."""
    return (
        F.when(F.expr(f"greatest(count_zscore, amount_zscore) >= {threshold}"), "spike")
        .when(F.expr(f"least(count_zscore, amount_zscore) <= {-threshold}"), "drop")
        .otherwise("normal")
    )
