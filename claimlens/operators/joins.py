"""Equi-joins that mitigate skew by salting hot keys.

Placeholder ids, null ids and resent rows can put a large part of a fact table under one join key.
Adaptive query execution splits skewed partitions only in some plans: not on the right of a left
join, and not when the other side comes directly from an aggregation. These joins detect hot keys
from a sample and salt only those keys. A key is hot if it has many rows on either side or produces
many output rows. Sampling affects only partitioning, never the join result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.operators.sizing import is_small, is_small_dimension, will_be_broadcast
from claimlens.sources.storage import materialize

HOT_KEY_CONF_KEY = "spark.claimlens.hotKeyRows"
HOT_KEY_ROWS = 100_000

# Join output is pipelined, so a task can emit more rows than it should sort.
_PAIRS_PER_ROW = 10

# Expected number of sampled rows, on the larger side, for a key right at the hot key threshold.
_SAMPLED_ROWS = 20

# Maximum number of hot keys to inline in the query plan. A longer list is materialized.
_MAX_INLINE_KEYS = 1_000

# Integer column from which the salt is derived. It must be deterministic across task retries, or a
# row could be joined twice or not at all.
_SALT_SOURCE_COLUMN = "_spread"
SaltStrategy = Callable[[DataFrame], DataFrame]

_SALT_COLUMNS = ("_left_salt", "_right_salt")


def lookup_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Add attributes (names or ``name AS alias``) from a dimension. Unmatched keys get nulls.

    The dimension is broadcast if it is small enough, and joined like any other table otherwise.
    """
    lookup_df = dimension.selectExpr(key, *attributes)
    if is_small_dimension(lookup_df):
        return facts.join(F.broadcast(lookup_df), key, "left")
    if facts.isStreaming:
        return facts.join(lookup_df, key, "left")
    return attach(facts, lookup_df, [key])


def attach(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    in_file_order: bool = False,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a summary with only a few rows per key.

    Hot keys are salted by input partition id by default. Set ``in_file_order`` to salt per row,
    but only if the rows are read directly from files, so that their order is stable across retries.
    """
    if is_small(rows.select(*keys)) or will_be_broadcast(summary):
        return rows.join(summary, list(keys), how)
    salt_strategy = _salt_by_position if in_file_order else _salt_by_partition_id
    return _salted_join(
        rows, summary, keys, how, find_hot_keys(keys, rows), salt_strategy
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose keys have no match in ``other``. Both sides may have hot keys."""
    other_keys = other.select(*keys).distinct().withColumn("_present", F.lit(True))
    return (
        attach(rows, other_keys, keys)
        .filter("isnull(_present)")
        .selectExpr(*rows.columns)
    )


def join_facts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two tables, either of which may have hot keys. ``how`` is ``left`` or ``inner``."""
    # Check even small tables for hot keys: a few thousand rows per side can join into millions.
    return _salted_join(
        left,
        right,
        keys,
        how,
        find_hot_keys(keys, left, right),
        _salt_by_sorted_position,
    )


def find_hot_keys(
    keys: Sequence[str], left: DataFrame, right: DataFrame | None = None
) -> DataFrame:
    """Return the keys that are too large for one task, with the salt bucket count for each side."""
    conf = left.sparkSession.conf
    rows_per_task = int(conf.get(HOT_KEY_CONF_KEY, str(HOT_KEY_ROWS)))
    pairs_per_task = _PAIRS_PER_ROW * rows_per_task
    max_tasks = 4 * _shuffle_partitions(left)
    min_hot_rows = (
        rows_per_task if right is None else min(rows_per_task, pairs_per_task**0.5)
    )
    fraction = min(1.0, _SAMPLED_ROWS / min_hot_rows)

    keys_df = left.select(*keys, F.lit(True).alias("_is_left"))
    if right is not None:
        keys_df = keys_df.union(right.select(*keys, F.lit(False)).dropna())
    # A side with no sampled rows may not be empty, so add the expected gap between sampled rows.
    left_estimate, right_estimate = (
        f"(count_if({side_filter}) + {1 - fraction}d) / {fraction}d"
        for side_filter in ("_is_left", "NOT _is_left")
    )
    if right is None:
        right_estimate = "1"
    # Of all salt grids with enough cells for the output, the one with equal left and right row
    # counts per cell replicates the fewest rows.
    grid_cells = f"least(_left * _right / {pairs_per_task}, {max_tasks})"
    grid_columns = (
        f"least({grid_cells}, sqrt(try_divide({grid_cells} * _right, _left)))"
    )

    def count_salt_buckets(row_count: str, buckets_for_pairs: str) -> Column:
        buckets_for_rows = f"least({row_count} / {rows_per_task}, {max_tasks})"
        return F.expr(
            f"int(ceil(greatest(1, {buckets_for_rows}, {buckets_for_pairs})))"
        )

    return (
        keys_df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(
            F.expr(left_estimate).alias("_left"), F.expr(right_estimate).alias("_right")
        )
        .withColumn("_right_ways", count_salt_buckets("_right", grid_columns))
        .withColumn(
            "_left_ways", count_salt_buckets("_left", f"{grid_cells} / _right_ways")
        )
        .filter("_left_ways > 1 OR _right_ways > 1")
        .select(F.struct(*keys).alias("_hot_key"), "_left_ways", "_right_ways")
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame,
    salt_strategy: SaltStrategy,
) -> DataFrame:
    """Join two tables, distributing each key from :func:`find_hot_keys` over a grid of salts.

    The salt assigns each left row to one grid row and each right row to one grid column, so every
    pair is joined in exactly one cell. All other keys use a single cell.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Only inner and left joins can be salted, not {how!r}")
    collected_keys = hot_keys.limit(_MAX_INLINE_KEYS + 1).toArrow()
    if not len(collected_keys):
        return left.join(right, list(keys), how)
    can_inline = len(collected_keys) <= _MAX_INLINE_KEYS
    hot_keys = (
        hot_keys.sparkSession.createDataFrame(collected_keys, hot_keys.schema)
        if can_inline
        else materialize(hot_keys)
    )
    hot_keys = F.broadcast(hot_keys) if is_small_dimension(hot_keys) else hot_keys

    right = right.dropna(subset=list(keys)).withColumn("_matched", F.lit(True))
    left = _salt(left, keys, hot_keys, salt_strategy, own="left", other="right")
    right = _salt(right, keys, hot_keys, salt_strategy, own="right", other="left")
    # A key that is hot on the right matches in some cell, so drop its unmatched left replicas.
    return (
        left.join(right.drop("_left_ways", "_right_ways"), [*keys, *_SALT_COLUMNS], how)
        .filter("_matched OR _right_ways = 1")
        .drop("_matched", "_left_ways", "_right_ways", *_SALT_COLUMNS)
    )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt_by_partition_id(df: DataFrame) -> DataFrame:
    return df.withColumn(_SALT_SOURCE_COLUMN, F.spark_partition_id())


def _salt_by_position(df: DataFrame) -> DataFrame:
    return df.withColumn(
        _SALT_SOURCE_COLUMN, F.xxhash64(F.monotonically_increasing_id())
    )


def _salt_by_sorted_position(df: DataFrame) -> DataFrame:
    # Salt by position because a row hash would not separate exact duplicates. A retried task may
    # receive its rows in a different order, so sort the hot key rows deterministically first.
    sort_key = F.when(
        F.isnotnull("_hot_key"), F.xxhash64(F.to_json(F.struct(*df.columns)))
    )
    return _salt_by_position(df.sortWithinPartitions(sort_key))


def _salt(
    df: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    salt_strategy: SaltStrategy,
    own: str,
    other: str,
) -> DataFrame:
    return (
        salt_strategy(df.join(hot_keys, F.struct(*keys) == F.col("_hot_key"), "left"))
        .fillna(1, ["_left_ways", "_right_ways"])
        .withColumn(
            f"_{own}_salt", F.expr(f"int(pmod({_SALT_SOURCE_COLUMN}, _{own}_ways))")
        )
        .withColumn(
            f"_{other}_salt", F.expr(f"explode(sequence(0, _{other}_ways - 1))")
        )
        .drop("_hot_key", _SALT_SOURCE_COLUMN)
        # Without this, Spark joins a small input in one task, however large the output is.
        .repartition(_shuffle_partitions(df), *keys, *_SALT_COLUMNS)
    )
