"""Views of the anomaly mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.marts.anomalies import GRAIN, row_order
from claimlens.operators.ordering import ascending, with_row_number, top

LEADING_COLUMNS = ("place", "retailer_name", "reason_code", "fiscal_quarter")


def anomaly_view(anomalies: DataFrame, only_anomalies: bool = True) -> DataFrame:
    """Return flagged rows by descending z-score, optionally followed by the unflagged rows."""
    df = anomalies.filter("is_anomaly") if only_anomalies else anomalies
    return with_row_number(df, [F.desc("is_anomaly"), *_zscore_desc_order()], "bigint")


def top_anomalies(anomalies: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most extreme anomalies, whether spikes or drops."""
    return top(anomalies.filter("is_anomaly"), row_order(), k).select(
        *LEADING_COLUMNS, "amount_zscore"
    )


def top_spikes(anomalies: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` spikes by amount z-score."""
    spikes = top(
        anomalies.filter("anomaly_direction = 'spike'"), _zscore_desc_order(), k
    )
    return spikes.select(
        *LEADING_COLUMNS,
        "deduction_count",
        "total_deduction_amount",
        "count_zscore",
        "amount_zscore"
    )


def _zscore_desc_order() -> list[Column]:
    return [F.desc("amount_zscore"), F.desc("count_zscore"), *ascending(*GRAIN)]
