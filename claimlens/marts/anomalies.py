"""Z-score anomaly detection on the quarterly claim series of each retailer and reason.

Each quarter is scored against its full series, including itself and later quarters. With n points
no z-score can exceed (n - 1) / sqrt(n), so a series needs at least six points to reach 2. To score
against prior quarters only, see ``analysis.trends.trailing_anomalies``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions import scores
from claimlens.functions.exact import percent, ratio, round_half_up
from claimlens.marts.totals import claim_totals
from claimlens.operators.joins import attach, lookup_dimension
from claimlens.operators.ordering import ascending
from claimlens.sources.schemas import DOUBLE, BOOLEAN, LONG, STRING, build_schema
from claimlens.sources.storage import checkpoint

SCHEMA = build_schema(
    retailer_name=STRING,
    reason_code=STRING,
    reason_description=STRING,
    fiscal_quarter=STRING,
    deduction_count=LONG,
    total_deduction_amount=DOUBLE,
    invalid_count=LONG,
    invalid_amount=DOUBLE,
    invalid_rate_pct=DOUBLE,
    avg_count_hist=DOUBLE,
    avg_amount_hist=DOUBLE,
    count_zscore=DOUBLE,
    amount_zscore=DOUBLE,
    is_anomaly=BOOLEAN,
    anomaly_direction=STRING,
)

SERIES_KEYS = ("retailer_name", "reason_code")
GRAIN = (*SERIES_KEYS, "reason_description", "fiscal_quarter")


def deduction_anomalies(
    claims: DataFrame, retailers: DataFrame, threshold: float = scores.ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute z-scores and flags per retailer name, reason code, description and quarter."""
    scored_df = series_zscores(series_stats(retailer_reason_totals(claims, retailers)))
    return (
        scored_df.withColumns(
            {
                "deduction_count": F.col("claims"),
                "total_deduction_amount": round_half_up("gross_sum"),
                "invalid_count": F.col("invalid_claims"),
                "invalid_amount": round_half_up("invalid_sum"),
                "invalid_rate_pct": percent("invalid_claims", "claims", 1),
                "anomaly_direction": scores.anomaly_direction(threshold),
            }
        )
        .withColumn("is_anomaly", F.expr("anomaly_direction != 'normal'"))
        .selectExpr(*SCHEMA.names)
    )


def row_order() -> list[Column]:
    """Return the sort order: anomalies first, then absolute z-scores descending."""
    return [
        F.desc("is_anomaly"),
        scores.abs_score("amount_zscore").desc(),
        scores.abs_score("count_zscore").desc(),
        *ascending(*GRAIN),
    ]


def retailer_reason_totals(claims: DataFrame, retailers: DataFrame) -> DataFrame:
    """Aggregate claim counts and amounts by retailer name, reason code, description and quarter."""
    totals = claim_totals(
        lookup_dimension(claims, retailers, "retailer_id", "retailer_name"), GRAIN
    )
    return totals.select(*GRAIN, "claims", "invalid_claims", "gross_sum", "invalid_sum")


def series_stats(totals: DataFrame) -> DataFrame:
    """Add the series mean and standard deviation to each row. Missing quarters are ignored.

    Free-text descriptions make the size of a series unbounded, so statistics are aggregated and
    joined back. A window function would put the whole series in a single task.
    """
    series_df = checkpoint(totals.withColumn("series", F.struct(*SERIES_KEYS)))
    stats_df = series_df.groupBy("series").agg(
        F.avg("claims").alias("count_mean"),
        scores.sample_stddev("claims").alias("count_sd"),
        F.expr("try_divide(double(sum(gross_sum)), count(gross_sum)) AS amount_mean"),
        scores.sample_stddev("gross_sum").alias("amount_sd"),
        ratio("sum(claims)", "count(*)", 2).alias("avg_count_hist"),
        ratio("sum(gross_sum)", "count(gross_sum)", 0).alias("avg_amount_hist"),
    )
    return attach(series_df, stats_df, ["series"], "inner").drop("series")


def series_zscores(df: DataFrame) -> DataFrame:
    """Add count and amount z-scores to the output of :func:`series_stats`."""
    return df.withColumns(
        {
            "count_zscore": scores.zscore(
                F.expr("claims - count_mean"), F.col("count_sd")
            ),
            "amount_zscore": scores.zscore(
                F.expr("gross_sum - amount_mean"), F.col("amount_sd")
            ),
        }
    )
