"""Deterministic, size-limited sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_HASH_BUCKETS = 1 << 52


def bounded_sample(
    df: DataFrame, max_rows: int, row_count: int | None = None
) -> DataFrame:
    """Return up to ``max_rows`` rows in a single partition, selected and ordered by row hash.

    The sample is independent of input partitioning. Pass ``row_count``, if known, to skip a count.
    """
    row_count = df.count() if row_count is None else row_count
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_HASH_BUCKETS))
    # Pre-filter so that tasks do not each send a full top-N result to the final merge task.
    fraction = min(1.0, (2 * max_rows + 20) / max(row_count, 1))
    return (
        df.filter(bucket < int(fraction * _NUM_HASH_BUCKETS))
        .orderBy(bucket)
        .limit(max_rows)
    )
