"""Materialization and join helpers for operators that run multiple shuffles."""

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.joins import lookup_dimension
from claimlens.session import changed_settings
from claimlens.sources.storage import materialize, scratch_folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# For steps at least this long, a driver GC adds relatively little overhead.
_LONG_STEP_SECONDS = 2

TILE_COLUMNS = ("tile_row", "tile_column")


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files.

    The result survives executor loss. Adaptive query execution can also split a skewed key when
    joining to a materialized table, which it cannot do when joining directly to the aggregation
    that produced it.
    """
    with _resource_cleanup(df.sparkSession):
        return materialize(df)


@contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`store`, for a large result that is only needed inside the ``with`` block."""
    with scratch_folder(df.sparkSession, "work") as folder:
        with _resource_cleanup(df.sparkSession):
            materialized_df = materialize(df, folder)
        yield materialized_df


@contextmanager
def _resource_cleanup(spark: SparkSession) -> Iterator[None]:
    """Clean up a step's shuffle files when it ends, and trigger a driver GC after a long step.

    Spark releases broadcasts from completed stages only after a driver GC, which it requests every
    30 minutes. Many consecutive steps would grow the heap to its limit before then.
    """
    start_time = time.monotonic()
    with changed_settings(spark, _SHUFFLE_CLEANUP_CONF):
        yield
    if time.monotonic() - start_time >= _LONG_STEP_SECONDS:
        spark._jvm.System.gc()


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow, one-row-per-key table joined to much larger data.

    The table grows with the corpus, so it is not broadcast. Building a hash table per partition
    avoids sorting the large side, such as the document texts.
    """
    return df.hint("shuffle_hash")


def tile_grids(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int
) -> DataFrame:
    """Return ``n_rows`` and ``n_columns`` for multi-tile keys, at ``tile_rows`` rows per side."""
    keys_df = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    return store(
        keys_df.groupBy(key)
        .agg(
            F.ceil(F.count_if("is_left") / tile_rows).alias("n_rows"),
            F.ceil(F.count_if(~F.col("is_left")) / tile_rows).alias("n_columns"),
        )
        .filter("n_rows * n_columns > 1")
    )


def assign_tiles(
    left: DataFrame, right: DataFrame, key: str, id_col: str, grids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_COLUMNS`` to salt skewed join keys according to their :func:`tile_grids`.

    Each pair of left and right rows with the same key shares exactly one tile. ``id_col`` must
    distinguish the rows within a key; hashing it keeps tile assignment stable across task retries.
    """

    def add_tile_columns(
        df: DataFrame, salted_axis: str, replicated_axis: str
    ) -> DataFrame:
        return lookup_dimension(df, grids, key, "n_rows", "n_columns").selectExpr(
            *df.columns,
            f"int(pmod(xxhash64({id_col}), coalesce(n_{salted_axis}s, 1))) AS tile_{salted_axis}",
            f"explode(sequence(0, int(coalesce(n_{replicated_axis}s, 1)) - 1)) AS tile_{replicated_axis}",
        )

    return add_tile_columns(left, "row", "column"), add_tile_columns(
        right, "column", "row"
    )
