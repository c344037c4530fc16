"""Test skew-safe operators for correctness against brute force and for hot key distribution."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from claimlens.operators import joins, ordering, sizing
from claimlens.operators.spans import range_join_days
from claimlens.operators.stacking import union_and_sum
from claimlens.session import changed_settings
from claimlens.sources.storage import checkpoint
from tests.support import make_df, values


def make_keyed_data(spark, key_counts, column):
    keys = [key for key, count in key_counts.items() for _ in range(count)]
    rows = [{"key": key, column: i % 7} for i, key in enumerate(keys)]
    return make_df(spark, f"key string, {column} int", rows).repartition(16), rows


def get_max_partition_share(df) -> float:
    row_counts = Counter(
        values(df.withColumn("task", F.spark_partition_id()), "task", *df.columns)
    )
    partition_sizes = Counter()
    for (partition_id, *_), count in row_counts.items():
        partition_sizes[partition_id] += count
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_returns_each_matching_pair_once(spark, either_size, how):
    left, left_rows = make_keyed_data(
        spark, {"a": 90, "b": 2, "c": 40, None: 30, "lost": 25, "d": 1}, "x"
    )
    right, right_rows = make_keyed_data(
        spark, {"a": 2, "b": 400, "c": 35, None: 30, "extra": 25}, "y"
    )
    expected = Counter()
    for row in left_rows:
        matches = [
            other["y"]
            for other in right_rows
            if row["key"] and other["key"] == row["key"]
        ]
        for y in matches or ([None] if how == "left" else []):
            expected[row["key"], row["x"], y] += 1
    joined_df = joins.join_facts(left, right, ["key"], how)
    assert joined_df.columns == ["key", "x", "y"]
    assert Counter(values(joined_df, *joined_df.columns)) == expected


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_join_distributes_hot_key_on_either_side(spark, as_if_large, hot_side):
    skewed_df, _ = make_keyed_data(spark, {"hot": 3_000}, "x")
    small_df, _ = make_keyed_data(spark, {"hot": 1, "other": 1}, "y")
    sides = (skewed_df, small_df) if hot_side == "left" else (small_df, skewed_df)
    assert get_max_partition_share(sides[0].join(sides[1], "key", "left")) > 0.99
    assert get_max_partition_share(joins.join_facts(*sides, ["key"])) < 0.4


def test_duplicate_rows_in_one_file_are_distributed(spark, as_if_large, tmp_path):
    duplicates_df = make_df(spark, "key string", [{"key": "hot"}] * 3_000)
    duplicates_df.coalesce(1).write.parquet(str(tmp_path / "copies"))
    df = spark.read.parquet(str(tmp_path / "copies"))
    summary_df = df.groupBy("key").count()
    assert (
        get_max_partition_share(
            joins.attach(df, summary_df, ["key"], in_file_order=True)
        )
        < 0.4
    )
    assert get_max_partition_share(joins.join_facts(df, summary_df, ["key"])) < 0.4


@pytest.mark.parametrize("join", [joins.attach, joins.join_facts])
def test_partition_assignment_is_independent_of_shuffled_row_order(
    spark, as_if_large, join
):
    shuffled_df = (
        spark.range(2_000).withColumn("key", F.lit("hot")).repartition(16, "id")
    )
    summary_df = make_df(spark, "key string", [{"key": "hot"}])

    def get_partition_ids(order):
        joined_df = join(
            checkpoint(shuffled_df.sortWithinPartitions(order)), summary_df, ["key"]
        )
        return dict(
            values(joined_df.withColumn("task", F.spark_partition_id()), "id", "task")
        )

    first_attempt = get_partition_ids(F.asc("id"))
    assert len(set(first_attempt.values())) > 1
    assert get_partition_ids(F.desc("id")) == first_attempt


def test_attach_distributes_null_keys(spark, as_if_large):
    df, _ = make_keyed_data(spark, {None: 3_000, "a": 1}, "x")
    summary_df = df.groupBy("key").count()
    assert get_max_partition_share(joins.attach(df, summary_df, ["key"])) < 0.4


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "1"])
def test_join_handles_any_number_of_hot_keys(spark, as_if_large, broadcast_bytes):
    left = spark.range(1_500 * 12).selectExpr("id % 1500 AS key")
    right = spark.range(1_500 * 2).selectExpr("id % 1500 AS key")
    assert joins.find_hot_keys(["key"], left, right).count() == 1_500
    with changed_settings(
        spark, {sizing.BROADCAST_DIMENSION_CONF_KEY: broadcast_bytes}
    ):
        assert joins.join_facts(left, right, ["key"]).count() == 1_500 * 24


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(5_000, 5_000), (200, 90_000), (90_000, 200)]
)
def test_small_high_fanout_join_is_distributed_by_default(
    spark, tmp_path, left_rows, right_rows
):
    def make_input_df(name, count):
        duplicates_df = spark.range(count, numPartitions=1).selectExpr("'S' AS key")
        duplicates_df.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    joined_df = joins.join_facts(
        make_input_df("left", left_rows), make_input_df("right", right_rows), ["key"]
    )
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == left_rows * right_rows
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


@pytest.mark.parametrize(
    ("limit", "join"), [("1000000", "BroadcastHash"), ("1", "SortMerge")]
)
def test_dimension_is_broadcast_only_within_threshold(
    spark, as_if_large, capsys, limit, join
):
    facts_df, _ = make_keyed_data(spark, {"a": 5, "unknown": 2, None: 1}, "x")
    dimension_df = make_df(
        spark, "key string, name string", [{"key": "a", "name": "A"}]
    )
    with changed_settings(spark, {sizing.BROADCAST_DIMENSION_CONF_KEY: limit}):
        enriched_df = joins.lookup_dimension(
            facts_df, dimension_df, "key", "name AS label"
        )
    enriched_df.explain()
    assert f"{join}Join" in capsys.readouterr().out
    assert Counter(values(enriched_df, "label")) == {"A": 5, None: 3}


def test_anti_join_preserves_null_keys_and_duplicates(spark, either_size):
    left, _ = make_keyed_data(spark, {"gone": 40, "kept": 30, None: 20}, "x")
    right, _ = make_keyed_data(spark, {"gone": 25, None: 25}, "y")
    unmatched_df = joins.anti_join(left, right, ["key"])
    assert Counter(values(unmatched_df, "key")) == {"kept": 30, None: 20}


@pytest.fixture
def groups():
    rng = random.Random(3)
    sizes = {"hot": 900, None: 300, "single": 1, "few": 5}
    return {
        key: [rng.choice([None, 1, 5, 9]) for _ in range(n)] for key, n in sizes.items()
    }


@pytest.fixture
def series(spark, groups):
    rows = [
        {"key": k, "step": i, "x": x}
        for k, xs in groups.items()
        for i, x in enumerate(xs)
    ]
    random.Random(4).shuffle(rows)
    return make_df(spark, "key string, step int, x int", rows)


def test_running_totals_cross_partition_boundaries(series, groups, either_size):
    amounts = {"place": F.lit(1), "so_far": F.zeroifnull("x")}
    result = ordering.running_totals(series, ["key"], [F.asc("step")], amounts)
    assert Counter(values(result, "key", "step", "place", "so_far")) == Counter(
        (key, step, step + 1, total)
        for key, xs in groups.items()
        for step, total in enumerate(accumulate(x or 0 for x in xs))
    )


def test_lag_crosses_partition_boundaries(series, groups, either_size):
    result = ordering.with_lag(series, ["key"], [F.asc("step")], "x", "before")
    assert Counter(values(result, "key", "step", "before")) == Counter(
        (key, step, x)
        for key, xs in groups.items()
        for step, x in enumerate([None, *xs[:-1]])
    )


def test_running_totals_distribute_large_group_across_partitions(series, as_if_large):
    hot_key_df = series.filter("key = 'hot'")
    result = ordering.running_totals(
        hot_key_df, ["key"], [F.desc("step")], {"place": F.lit(1)}
    )
    assert get_max_partition_share(result) < 0.2


def test_tied_rows_get_distinct_row_numbers(series, either_size):
    result = ordering.with_row_number(series, ordering.ascending("x"))
    assert values(result, "place") == list(range(1, series.count() + 1))
    assert values(result, "x") == sorted(
        values(series, "x"), key=lambda x: (x is None, x)
    )


def test_range_join_matches_days_to_containing_ranges(spark):
    rng = random.Random(5)
    days = [date(1969, 10, 1) + timedelta(offset) for offset in range(0, 900, 3)]
    date_ranges = {
        (d, d + timedelta(rng.choice([-1, 0, 31, 32, 384, 385]))) for d in days[::4]
    }
    date_ranges |= {
        (date(1600, 1, 1), date(9999, 12, 31)),
        (None, days[9]),
        (days[9], None),
    }
    result = range_join_days(
        make_df(
            spark,
            "key int, day date",
            [{"key": k, "day": d} for d in days for k in (1, 2)],
        ),
        make_df(
            spark,
            "key int, first_day date, last_day date",
            [
                {"key": 1, "first_day": start, "last_day": end}
                for start, end in date_ranges
            ],
        ),
        ["key"],
    )
    assert sorted(values(result, "day", "first_day", "last_day")) == sorted(
        (day, start, end)
        for day in days
        for start, end in date_ranges
        if start and end and start <= day <= end
    )


def test_union_and_sum_groups_null_keys(spark):
    left = make_df(spark, "key string, a long", [{"a": 1}, {"key": "k", "a": 2}])
    right = make_df(spark, "key string, b long", [{"b": 3}])
    result = union_and_sum([left, right], ["key"])
    assert set(values(result, "key", "a", "b")) == {(None, 1, 3), ("k", 2, 0)}
