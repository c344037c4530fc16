"""Tests for line deduplication, the similarity join and edit distance against brute force."""

import random
import re
import time
from itertools import combinations
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from claimlens.llm import edit_distance, edit_join, edit_search, steps
from claimlens.llm.edit_distance import (
    banded_distance,
    character_sketch,
    common_prefix_length,
    distance_within,
)
from claimlens.llm.edit_join import find_similar_lines
from claimlens.llm.line_dedup import dedup_lines
from claimlens.llm.steps import tile_grids
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    prose,
    uses_python_udf,
    add_conflicting_columns,
)
from tests.support import make_df, collect_rows, values

LETTERS = "ab é😀"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randint(0, 1) :]
    return text


def generate_near_duplicates(
    rng: random.Random, lengths: list[int], n_variants: int
) -> list[str]:
    base_lines = ["".join(rng.choices(LETTERS, k=length)) for length in lengths]
    return [
        apply_random_edits(rng, line, rng.randint(0, 3))
        for line in base_lines
        for _ in range(n_variants)
    ]


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_distance_and_sketch_lower_bound(spark, limit):
    rng = random.Random(limit)
    texts = [
        "".join(rng.choices(LETTERS, k=rng.choice([0, 1, 4, 9, 80])))
        for _ in range(500)
    ]
    pairs = [
        {"a": text, "b": apply_random_edits(rng, text, rng.randint(0, limit + 3))}
        for text in texts
    ]
    a, b = F.col("a"), F.col("b")
    hamming_distance = F.bit_count(character_sketch(a).bitwiseXOR(character_sketch(b)))
    result_df = make_df(spark, "a string, b string", pairs).withColumns(
        {
            "edits": banded_distance(a, b, limit),
            "flipped": hamming_distance,
            "alike": common_prefix_length(a, b),
        }
    )
    for row in collect_rows(result_df):
        edits = distance(row["a"], row["b"])
        assert row["edits"] == (edits if edits <= limit else None), row
        assert row["flipped"] <= 2 * edits - abs(len(row["a"]) - len(row["b"])), row
        assert row["alike"] == len(commonprefix([row["a"], row["b"]])), row


@pytest.mark.parametrize("short_chars", [-1, 512])
def test_distance_within_applies_per_row_threshold(spark, monkeypatch, short_chars):
    monkeypatch.setattr(edit_distance, "_SHORT_CHARS", short_chars)
    rng = random.Random(2)
    pairs = []
    for _ in range(600):
        text = "".join(
            rng.choices(LETTERS[: rng.randint(1, 5)], k=rng.choice([0, 1, 4, 32, 90]))
        )
        a, b = rng.sample([text, apply_random_edits(rng, text, rng.randint(0, 14))], 2)
        pairs.append({"a": a, "b": b, "most": rng.randint(0, 12)})
    edits = distance_within(F.col("a"), F.col("b"), F.col("most"))
    result_df = make_df(spark, "a string, b string, most int", pairs).withColumn(
        "edits", edits
    )
    for row in collect_rows(result_df):
        expected = distance(row["a"], row["b"])
        assert row["edits"] == (expected if expected <= row["most"] else None), row


def test_scattered_edits_avoid_quadratic_runtime(spark):
    # The line and its corrupted copy are synthetic test data.
    line = "".join(random.Random(3).choices("abcdef ", k=300_000))
    corrupted = "".join("#" if pos % 7500 == 9 else c for pos, c in enumerate(line))
    pair_df = make_df(spark, "a string, b string", [{"a": line, "b": corrupted}])
    edits = distance_within(F.col("a"), F.col("b"), F.lit(15_000))
    start_time = time.monotonic()
    assert pair_df.select(edits).first()[0] == 40
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize(("max_edits", "tile_rows"), [(1, 4096), (2, 4), (3, 4096)])
def test_similarity_join_finds_all_pairs(spark, max_edits, tile_rows):
    lengths = [0, 2, 5, 12, 32, 47, 48, 54, 64, 96]
    lines = sorted(set(generate_near_duplicates(random.Random(max_edits), lengths, 14)))
    lines_df = make_df(
        spark, "line string", [{"line": line} for line in [*lines, lines[-1], None]]
    )
    result_df = find_similar_lines(
        lines_df.withColumn("line_id", F.col("line")), max_edits, tile_rows
    )
    candidates = [
        (a, b) for a, b in combinations(lines, 2) if abs(len(a) - len(b)) <= max_edits
    ]
    expected = [
        (a, b, edits) for a, b in candidates if (edits := distance(a, b)) <= max_edits
    ]
    assert len(expected) > 50
    assert (
        sorted((*sorted((a, b)), edits) for a, b, edits in result_df.collect())
        == expected
    )


def test_join_reduces_skew_from_templated_lines_without_missing_pairs(
    spark, monkeypatch
):
    rng = random.Random(4)
    templated_lines = [
        f"Order no. {rng.getrandbits(36):09x} is sent." for _ in range(150)
    ]
    lines = sorted(
        {
            *templated_lines,
            *(
                apply_random_edits(rng, line, rng.randint(1, 3))
                for line in templated_lines[:60]
            ),
        }
    )
    max_grid_sizes = []

    def spy_tile_grids(*args):
        grids_df = tile_grids(*args)
        max_grid_sizes.append(
            max(
                (g["n_rows"] * g["n_columns"] for g in collect_rows(grids_df)),
                default=1,
            )
        )
        return grids_df

    monkeypatch.setattr(edit_join, "tile_grids", spy_tile_grids)
    # Allow many outliers from the template's prefix and suffix, as their pairs must be found too.
    monkeypatch.setattr(edit_join, "_STRAY_SHARE", 0.3)
    lines_df = make_df(spark, "line string", [{"line": line} for line in lines])
    result_df = find_similar_lines(
        lines_df.withColumn("line_id", F.col("line")), tile_rows=12
    )
    expected = [
        (a, b, edits)
        for a, b in combinations(lines, 2)
        if (edits := distance(a, b)) <= 2
    ]
    assert len(expected) > 30
    assert (
        sorted((*sorted((a, b)), edits) for a, b, edits in result_df.collect())
        == expected
    )
    assert max_grid_sizes[0] > 100 and max_grid_sizes[-1] < 10


@pytest.mark.parametrize("percent", [0, 5])
def test_removes_near_duplicates_of_earlier_lines(spark, as_if_large, percent):
    rng = random.Random(7)
    pool = [
        *generate_near_duplicates(rng, [3, 19, 20, 21, 30, 48, 49, 60], 12),
        "",
        " \t",
    ]
    texts = [rng.choices(pool, k=rng.randint(1, 6)) for _ in range(50)]

    def is_near_duplicate(a: str, b: str) -> bool:
        limit = max(2, max(len(a), len(b)) * percent // 100)
        is_candidate = min(len(a), len(b)) >= 20 and abs(len(a) - len(b)) <= limit
        return a == b or is_candidate and distance(a, b) <= limit

    seen, expected = [], []
    for doc_id, lines in enumerate(texts):
        retained, removed = [], []
        for line_number, line in enumerate(lines):
            source = next(
                (s for s in seen if line.strip() and is_near_duplicate(s[2], line)),
                None,
            )
            if source:
                removed.append(
                    (line_number, source[0], source[1], distance(source[2], line))
                )
            else:
                retained.append(line)
            seen.append((doc_id, line_number, line))
        expected.append((doc_id, "\n".join(retained), removed))

    docs_df = documents(spark, enumerate(map("\n".join, texts))).repartition(3)
    result_df = dedup_lines(docs_df, edit_percent=percent)
    assert not uses_python_udf(result_df)
    assert any(line[3] == 2 for _, _, removed in expected for line in removed)
    assert sorted(values(result_df, "doc_id", "text", "removed_lines")) == expected


def test_edit_threshold_scales_with_line_length(spark, monkeypatch):
    # The lines and their corrupted copies are synthetic test data.
    rng = random.Random(5)
    lines, expected = [], {}

    def add_line(line: str, source: int | None = None, edits: int = 0) -> int:
        expected[len(lines)] = [] if source is None else [(0, source, 0, edits)]
        lines.append(line)
        return len(lines) - 1

    def spread_edits(line: str, edits: int, replacement: str) -> str:
        """Apply one edit per leading segment to minimize the number of intact segments."""
        positions = range(7, 14 * edits, 14)
        return "".join(
            replacement.format(c) if pos in positions else c
            for pos, c in enumerate(line)
        )

    words = prose(rng, 60).split()
    add_line(
        " ".join([*words[:30], "#" * 9, *words[31:]]), add_line(" ".join(words)), 9
    )
    for size in (57, 60, 76, 100, 399, 1000, 6000):
        for replacement, max_edits in (
            ("#", size // 20),
            ("", size // 20),
            ("#{}", size // 19),
        ):
            matched_line, unmatched_line = (prose(rng, size)[:size] for _ in range(2))
            add_line(
                spread_edits(matched_line, max_edits, replacement),
                add_line(matched_line),
                max_edits,
            )
            add_line(unmatched_line)
            add_line(spread_edits(unmatched_line, max_edits + 1, replacement))
    # The third line shares most segments with the first, but only matches the second.
    base_line = prose(rng, 200)[:200]
    add_line(
        "#" * 16 + base_line[16:],
        add_line("#" * 8 + base_line[8:], add_line(base_line), 8),
        8,
    )

    monkeypatch.setattr(edit_search, "_ZONE_SEGMENTS", 100)
    monkeypatch.setattr(edit_search, "_TILE_ROWS", 2)
    result_df = dedup_lines(documents(spark, enumerate(lines)))
    assert dict(values(result_df, "doc_id", "removed_lines")) == expected


def make_ranked_lines_df(spark, lines: list[str]):
    rows = [
        {"rank": rank, "line": line, "size": len(line)}
        for rank, line in enumerate(lines)
    ]
    return make_df(spark, "rank long, line string, size int", rows)


def test_each_substring_is_emitted_once_across_passes(spark):
    # The lines are synthetic test data.
    rng = random.Random(8)
    texts = [
        prose(rng, 150),
        "x" * 200,
        " " * 130,
        *generate_near_duplicates(rng, [64, 77, 141, 300], 2),
    ]
    tolerance = edit_search.Tolerance(2, 5)
    emitted = []
    width = tolerance.width
    for search_pass in (
        edit_search._Pass(pass_index, 3, tasks=50) for pass_index in range(3)
    ):
        pieces_df = edit_search._pieces(
            make_ranked_lines_df(spark, texts), tolerance, search_pass
        )
        for rank, start, piece in values(pieces_df, "rank", "start", "piece"):
            assert texts[rank].startswith(piece, start)
            emitted += [
                (rank, start + offset) for offset in range(len(piece) - width + 1)
            ]
    expected = [
        (rank, pos)
        for rank, text in enumerate(texts)
        for pos in range(len(text) - width + 1)
    ]
    assert sorted(emitted) == expected


def test_skewed_search_finds_all_sources_without_tiling_dissimilar_lines(
    spark, monkeypatch
):
    # The lines and their corrupted copies are synthetic test data.
    rng = random.Random(9)
    prefix = prose(rng, 9)[:28]
    base_lines = [prose(rng, 30)[:size] for size in (70, 86, 130)]
    prefixed_lines = [
        prefix + "".join(rng.choices("abcdefgh ", k=84)) for _ in range(60)
    ]
    variants = sorted(
        {
            apply_random_edits(rng, line, rng.randint(1, 6))
            for line in base_lines
            for _ in range(40)
        }
    )
    lines = [*prefixed_lines, *rng.sample(variants, len(variants))]
    expected, tiled_ranks = [], set()
    for rank in range(len(prefixed_lines), len(lines)):
        for source in range(len(prefixed_lines), rank):
            a, b = lines[source], lines[rank]
            limit = max(len(a), len(b)) // 20
            if abs(len(a) - len(b)) <= limit and (edits := distance(a, b)) <= limit:
                expected.append((rank, source, edits))
                break

    def spy_tile_grids(left_df, right_df, *args):
        tiled_ranks.update(values(left_df, "rank"), values(right_df, "rank"))
        return tile_grids(left_df, right_df, *args)

    monkeypatch.setattr(edit_search, "tile_grids", spy_tile_grids)
    monkeypatch.setattr(edit_search, "_TILE_ROWS", 8)
    monkeypatch.setattr(edit_search, "_TURN_CHARS", 8000)
    result_df = edit_search.find_earliest_similar(
        make_ranked_lines_df(spark, lines), edit_search.Tolerance(2, 5)
    )
    assert len({source for _, source, _ in expected}) > 3 * len(base_lines)
    assert sorted(values(result_df, "rank", "source", "edits")) == expected
    assert min(tiled_ranks) >= len(prefixed_lines)


def test_length_pruned_passes_find_all_sources_in_multibyte_text(spark, monkeypatch):
    # The lines and their corrupted copies are synthetic test data.
    rng = random.Random(10)
    lines, expected = [], []
    # Each size starts a length bucket, so the truncated copy falls into the previous bucket.
    for size in (87, 130, 195, 292):
        for step in (1, -1):
            line = "".join(rng.choices("ab éЖ語😀", k=size))
            lines += [line, line[size // 20 :]][::step]
            expected.append((len(lines) - 1, len(lines) - 2, size // 20))
    # These characters have the same final UTF-8 byte.
    lines += ["é" * 100, "ĩ" * 100]
    original_look_up = edit_search._look_up
    scan_fractions = []

    def spy_look_up(df, *args):
        scan_fractions.append(df.filter(args[-1].may_need()).count() / df.count())
        return original_look_up(df, *args)

    monkeypatch.setattr(edit_search, "_look_up", spy_look_up)
    monkeypatch.setattr(edit_search, "_TURN_CHARS", 700)
    with edit_search.stored_by_size(make_ranked_lines_df(spark, lines)) as lines_df:
        result_df = edit_search.find_earliest_similar(
            lines_df, edit_search.Tolerance(2, 5)
        )
    assert sorted(values(result_df, "rank", "source", "edits")) == expected
    assert len(scan_fractions) == 4 and sum(scan_fractions) < 2


def test_materializations_are_bounded_and_only_two_scan_documents(
    spark, monkeypatch, tmp_path
):
    # The lines and their corrupted copies are synthetic test data.
    short_line = "a short line that is repeated"
    long_line = prose(random.Random(11), 40)
    rows = [
        (1, f"{short_line}\n{long_line}"),
        (2, f"{short_line}!\n###{long_line}\nend"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/given")
    original_materialize = steps.materialize
    reads_documents = []

    def spy_materialize(df, *args):
        reads_documents.append(any("/given/" in path for path in df.inputFiles()))
        return original_materialize(df, *args)

    monkeypatch.setattr(steps, "materialize", spy_materialize)
    result_df = dedup_lines(spark.read.parquet(f"{tmp_path}/given"))
    assert sorted(values(result_df, "doc_id", "text")) == [rows[0], (2, "end")]
    assert len(reads_documents) <= 20 and sum(reads_documents) == 2


def test_passes_disable_aqe_and_restore_session_config(spark, monkeypatch):
    # The line and its corrupted copy are synthetic test data.
    line = prose(random.Random(12), 40)
    conf_keys = "spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions"
    original_conf = [spark.conf.get(key) for key in conf_keys]
    original_materialize = steps.materialize
    plans = []

    def spy_materialize(df, *args):
        if {"chosen", "shared"} & set(df.columns):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, *args)

    monkeypatch.setattr(steps, "materialize", spy_materialize)
    lines_df = make_ranked_lines_df(spark, [line, f"###{line}"])
    result_df = edit_search.find_earliest_similar(lines_df, edit_search.Tolerance(2, 5))
    assert values(result_df, "rank", "source", "edits") == [(1, 0, 3)]
    assert len(plans) == 2 and not any("AdaptiveSparkPlan" in plan for plan in plans)
    assert [spark.conf.get(key) for key in conf_keys] == original_conf


@pytest.mark.parametrize(("seconds", "collections"), [(0, 1), (3600, 0)])
def test_full_gc_runs_only_after_long_steps(spark, monkeypatch, seconds, collections):
    def get_full_gc_count() -> int:
        beans = (
            spark._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
        )
        return sum(
            b.getCollectionCount() for b in beans if re.search("Old|Sweep", b.getName())
        )

    monkeypatch.setattr(steps, "_LONG_STEP_SECONDS", seconds)
    initial_gc_count = get_full_gc_count()
    assert steps.store(spark.range(3)).count() == 3
    assert get_full_gc_count() - initial_gc_count == collections


def test_substring_codegen_is_identical_across_passes(spark, capsys):
    lines_df = make_ranked_lines_df(spark, [prose(random.Random(13), 40)])
    generated_sources = set()
    for pass_index, labels in enumerate([(0, 399), (400, 999)]):
        search_pass = edit_search._Pass(pass_index, 2, tasks=1, labels=labels)
        edit_search._pieces(lines_df, edit_search.Tolerance(2, 5), search_pass).explain(
            "codegen"
        )
        stages = capsys.readouterr().out.split("== Subtree")
        (substring_stage,) = (stage for stage in stages if " AS piece" in stage)
        generated_sources.add(substring_stage.split("Generated code:")[1].strip())
    assert len(generated_sources) == 1


def test_skewed_candidate_pairs_are_not_materialized(spark, monkeypatch):
    # The synthetic lines share the same characters, each with three adjacent transpositions.
    base_line = "".join(chr(0x400 + n) for n in range(99))

    def transpose_chars(*triple_indices: int) -> str:
        triples = [base_line[pos : pos + 3] for pos in range(0, len(base_line), 3)]
        return "".join(
            t[1] + t[0] + t[2] if n in triple_indices else t
            for n, t in enumerate(triples)
        )

    lines = [
        transpose_chars(i, 11 + j, 22 + (i + j) % 11)
        for i in range(11)
        for j in range(11)
    ]
    original_materialize = steps.materialize
    row_counts = []

    def spy_materialize(*args):
        row_counts.append((materialized_df := original_materialize(*args)).count())
        return materialized_df

    monkeypatch.setattr(steps, "materialize", spy_materialize)
    lines_df = make_ranked_lines_df(spark, [*lines, f"{lines[70]}!"])
    result_df = edit_search.find_earliest_similar(lines_df, edit_search.Tolerance(2, 5))
    assert values(result_df, "rank", "source", "edits") == [(len(lines), 70, 1)]
    assert max(row_counts) < len(lines) ** 2 / 4


def test_handles_edge_case_rows(spark):
    shared_line = "a line that several documents have"
    repeated_doc_line = "a line of the repeated document"
    long_line = "".join(random.Random(1).choices("abcdef ", k=200_000))
    cases = [
        ((None, f"{shared_line}\nno id"), "no id"),
        (
            (9, f"{shared_line}\n\n{repeated_doc_line}\n"),
            f"{shared_line}\n\n{repeated_doc_line}\n",
        ),
        (
            (9, f"{shared_line}\n\n{repeated_doc_line}\n"),
            f"{shared_line}\n\n{repeated_doc_line}\n",
        ),
        ((10, f"{shared_line}!"), ""),
        ((1, None), None),
        ((2, ""), ""),
        ((3, long_line), long_line),
        ((4, f"x{long_line[1:-1]}\nend"), "end"),
    ]
    docs_df = documents(
        spark, [row for row, _ in cases] + [(5, "tie\nleft"), (5, "tie\nright")]
    )
    rows = collect_rows(dedup_lines(add_conflicting_columns(docs_df, "removed_lines")))
    assert conflicting_columns_preserved(rows)
    actual = [(row["doc_id"], row["text"]) for row in rows if row["doc_id"] != 5]
    assert sorted(actual, key=str) == sorted(
        ((row[0], text) for row, text in cases), key=str
    )
    assert sum(row["text"].count("tie") for row in rows if row["doc_id"] == 5) == 1


def test_handles_empty_input(spark):
    assert collect_rows(dedup_lines(documents(spark, []))) == []
