"""Row numbers, running totals and lag over groups of any size.

A window function sorts each group in a single task. To avoid that, large inputs are
range-partitioned by group and sort order, which splits a big group into consecutive slices. Each
slice gets its own window, and the state from preceding slices is joined in as one carryover row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimlens.operators.sizing import is_small
from claimlens.sources.storage import checkpoint

_SLICE_KEYS = ["_group", "_slice"]


def ascending(*names: str) -> list[Column]:
    """Return the project's standard sort order: ascending, strings by code point, nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def top(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading ``place``. Each task keeps only its local top k."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_number.alias("place"), "*")


def with_row_number(
    df: DataFrame, order: Sequence[Column], row_number_type: str = "int"
) -> DataFrame:
    """Add a leading ``place`` column with the 1-based row number in the given order."""
    if is_small(df):
        row_number = F.row_number().over(Window.orderBy(*order))
        numbered_df = df.withColumn("place", row_number).orderBy("place")
    else:
        # Positions are consecutive within a slice, so one offset per slice yields row numbers.
        sliced_df = _range_partition(df, [], order)
        offsets_df = sliced_df.groupBy(*_SLICE_KEYS).agg(
            (
                F.sum(F.count("*")).over(_across_slices_window()) - F.max("_position")
            ).alias("_shift")
        )
        numbered_df = _join_carryover(sliced_df, offsets_df).withColumn(
            "place", F.expr("_position + _shift")
        )
    return numbered_df.selectExpr(f"{row_number_type}(place) AS place", *df.columns)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum of each non-null amount, including the current row."""
    df = df.withColumns(dict(amounts))
    if is_small(df):
        running_window = _cumulative_frame(
            Window.partitionBy(*keys).orderBy(*order), Window.currentRow
        )
        return df.withColumns(
            {name: F.sum(name).over(running_window) for name in amounts}
        )

    sliced_df = _range_partition(df, keys, order)
    preceding_window = _cumulative_frame(_across_slices_window(), -1)
    carryover_df = (
        sliced_df.groupBy(*_SLICE_KEYS)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *_SLICE_KEYS,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in amounts
            ),
        )
        .dropna()
    )
    running_window = _cumulative_frame(_within_slice_window(), Window.currentRow)
    totals = {
        name: F.sum(name).over(running_window) + F.zeroifnull(f"_before_{name}")
        for name in amounts
    }
    return (
        _join_carryover(_repartition_by_slice(sliced_df), carryover_df)
        .withColumns(totals)
        .select(*df.columns)
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    column: str,
    output_column: str,
) -> DataFrame:
    """Add ``column`` from the previous row as ``output_column``, null in each group's first row."""
    if is_small(df):
        return df.withColumn(
            output_column, F.lag(column).over(Window.partitionBy(*keys).orderBy(*order))
        )

    sliced_df = _range_partition(df, keys, order)
    carryover_df = (
        sliced_df.groupBy(*_SLICE_KEYS)
        .agg(F.max_by(column, "_position").alias("_last"))
        .select(
            *_SLICE_KEYS, F.lag("_last").over(_across_slices_window()).alias("_before")
        )
        .dropna()
    )
    is_slice_start = F.row_number().over(_within_slice_window()) == 1
    lag_value = F.when(is_slice_start, F.col("_before")).otherwise(
        F.lag(column).over(_within_slice_window())
    )
    return _join_carryover(_repartition_by_slice(sliced_df), carryover_df).select(
        *df.columns, lag_value.alias(output_column)
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give both plan branches the same partitions.
    return checkpoint(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                "_group": F.struct(*keys) if keys else F.lit(0),
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )


def _repartition_by_slice(df: DataFrame) -> DataFrame:
    # The window's own shuffle would hash-partition the slices, putting several in one task.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(num_partitions, "_slice")


def _join_carryover(df: DataFrame, carryover_df: DataFrame) -> DataFrame:
    # Only one group can span each boundary, so there is at most one carryover row per partition.
    return df.join(F.broadcast(carryover_df), _SLICE_KEYS, "left")


def _within_slice_window() -> WindowSpec:
    return Window.partitionBy(*_SLICE_KEYS).orderBy("_position")


def _across_slices_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
