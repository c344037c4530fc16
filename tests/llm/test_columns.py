"""Tests for the helpers shared by the text operators."""

import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import functions as F

from claimlens.llm import batches
from claimlens.llm.columns import document_key, located_matches, running_sums
from claimlens.llm.sampling import bounded_sample
from claimlens.llm.steps import TILE_COLUMNS, tile_grids, assign_tiles
from tests.llm.support import documents
from tests.support import make_df, collect_rows, values


def test_running_sums_match_accumulate_for_short_arrays(spark):
    arrays = [list(range(3, 3 + size)) for size in range(20)]
    df = make_df(spark, "xs array<int>", [{"xs": xs} for xs in arrays])
    actual = values(df.select(running_sums(F.col("xs")).alias("sums")), "sums")
    assert actual == [list(accumulate(xs)) for xs in arrays]


def test_match_offsets_use_code_points(spark):
    text = "12 😀é 345x6" + "." * 50 + "7"
    matches_df = documents(spark, [(1, text)]).select(
        F.inline(located_matches(F.col("text"), "[0-9]+"))
    )
    assert values(matches_df, "start", "end") == [
        match.span() for match in re.finditer("[0-9]+", text)
    ]
    assert values(matches_df, "before") == ["", " 😀é ", "x", "." * 40]


def test_document_keys_distinguish_null_from_empty(spark):
    rows = [
        (None, None),
        (None, ""),
        (1, None),
        (1, ""),
        (None, "1"),
        (1, "1"),
        (11, ""),
    ]
    keys = values(
        documents(spark, rows).select(F.hex(document_key()).alias("key")), "key"
    )
    assert len(set(keys) - {None}) == len(rows)


def test_tokenizes_sliced_arrow_array():
    words = batches.Words(pa.array(["skipped", "a  bé", None, " ", "c"])[1:])
    assert words.counts.tolist() == [2, 0, 0, 1]
    assert words.strings().to_pylist() == [b"a", "bé".encode(), b"c"]


def test_skewed_key_pairs_join_exactly_once_in_bounded_tiles(spark):
    df = spark.range(300).withColumn("k", F.greatest(F.col("id") - 199, F.lit(0)))
    left_df, right_df = assign_tiles(
        df, df, "k", "id", tile_grids(df, df, "k", tile_rows=50)
    )
    pairs = collect_rows(
        left_df.join(right_df.withColumnRenamed("id", "other"), ["k", *TILE_COLUMNS])
    )
    assert (
        len(pairs)
        == len({(pair["id"], pair["other"]) for pair in pairs})
        == 200 * 200 + 100
    )
    tile_sizes = Counter(
        (pair["k"], pair["tile_row"], pair["tile_column"]) for pair in pairs
    )
    assert max(tile_sizes.values()) < 2 * 50 * 50


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_ids, multi_partition_ids = (
        values(bounded_sample(spark.range(0, 5000, 1, n), 40), "id") for n in (1, 7)
    )
    assert (
        len(single_partition_ids) == 40 and single_partition_ids == multi_partition_ids
    )
