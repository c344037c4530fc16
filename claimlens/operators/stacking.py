"""Helpers that combine metrics from several tables using unions instead of joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_and_sum(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union DataFrames and sum every non-key column by ``keys``, defaulting missing values to 0.

    This acts as a null-safe full outer join of any number of aggregates in a single shuffle.
    """
    combined_df = union_by_name(dfs)
    metric_columns = [name for name in combined_df.columns if name not in keys]
    return combined_df.groupBy(*keys).agg(
        *(F.expr(f"zeroifnull(sum({name})) AS {name}") for name in metric_columns)
    )
