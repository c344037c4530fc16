"""Parquet layout and predicate pushdown for point lookups without a full table scan."""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

# More ids than this touch nearly every page, so a lookup is no faster than a full scan.
_MAX_PUSHDOWN_IDS = 500


def indexed_writer(df: DataFrame, key: str, *partition_by: str) -> DataFrameWriter:
    """Return a Parquet writer that sorts files by ``key`` and adds Bloom filters (no shuffle)."""
    options = {
        f"parquet.bloom.filter.enabled#{key}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    sorted_df = df.sortWithinPartitions(*partition_by, key)
    return (
        sorted_df.write.format("parquet").options(**options).partitionBy(*partition_by)
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` for a join, keeping at least the rows whose ``key`` is in ``keys_df``.

    A small set of ids is pushed down as a filter so that Parquet can skip files and pages. With
    too many ids, ``df`` is returned unfiltered.
    """
    ids = keys_df.select(key).dropna().distinct().take(_MAX_PUSHDOWN_IDS + 1)
    if len(ids) > _MAX_PUSHDOWN_IDS:
        return df
    return df.filter(F.col(key).isin([row[0] for row in ids]))
