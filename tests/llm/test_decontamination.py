"""Tests for the positional index and contamination search against a brute-force scan."""

import hashlib
import random
import re

import pytest

from claimlens.llm import decontamination, postings, queries
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)
from tests.support import make_df, collect_rows, read_table_rows, values


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def extract_ngrams(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    words = tokenize(text)
    count = max(len(words) - size + 1, min(len(words), 1))
    return {tuple(words[start : start + size]) for start in range(count)}


def find_matched_positions(
    words: list[bytes], ngram: tuple[bytes, ...], slop: int
) -> set[int]:
    positions = set()
    for start in (pos for pos, word in enumerate(words) if word == ngram[0]):
        candidates = iter(range(start, min(start + len(ngram) + slop, len(words))))
        matches = [
            next((pos for pos in candidates if words[pos] == word), None)
            for word in ngram
        ]
        if None not in matches:
            positions |= set(range(start, matches[-1] + 1))
    return positions


def make_items_df(spark, rows):
    return make_df(
        spark, "item_id long, text string", [{"item_id": i, "text": t} for i, t in rows]
    )


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 1 << 20), (2, 200)])
def test_phrase_and_proximity_search_match_brute_force(
    spark, tmp_path, slop, block_bytes
):
    rng = random.Random(slop)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice("aaAbcdé7") + rng.choice([" ", ", ", "_"])
            for _ in range(n_words)
        )

    docs = [(doc_id, random_text(rng.randint(0, 60))) for doc_id in range(80)]
    items = [(item_id, random_text(rng.randint(2, 9))) for item_id in range(14)] + [
        (14, "unheard of")
    ]
    postings.write_index(
        documents(spark, docs), str(tmp_path / "index"), segment_bytes=500
    )
    index = postings.read_index(spark, str(tmp_path / "index"))
    matches = collect_rows(
        postings.search(index, make_items_df(spark, items), 4, slop, block_bytes)
    )

    for allowed_slop in {0, slop}:
        actual = {
            (match["doc_id"], match["item_id"], pos)
            for match in matches
            if match["exact"] or allowed_slop
            for pos in range(match["start"], match["end"])
        }
        assert actual and actual == {
            (doc_id, item_id, pos)
            for doc_id, doc in docs
            for item_id, item in items
            for ngram in extract_ngrams(item, 4)
            for pos in find_matched_positions(tokenize(doc), ngram, allowed_slop)
        }


def test_benchmark_overlap_on_generated_documents(spark, sample_dir):
    item_ids_by_ngram = {}
    for item in read_table_rows(sample_dir, "benchmark"):
        for ngram in extract_ngrams(item["text"], 10):
            item_ids_by_ngram.setdefault(ngram, set()).add(str(item["item_id"]))
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    expected = []
    for doc in read_table_rows(sample_dir, "documents"):
        words = tokenize(doc["text"])
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions = hit_positions | set(range(start, start + size))
                    item_ids = item_ids | matched_ids
        ids_digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                len(words),
                len(hit_positions),
                len(item_ids),
                ids_digest,
                bool(hit_positions),
            )
        )
    result_df = queries.benchmark_overlap(spark, sample_dir).drop("n_near_hit")
    assert any(row[-1] for row in expected)
    assert sorted(map(tuple, result_df.collect())) == expected


EDGE_CASE_ITEMS = [
    (1, "Two words"),
    (1, "other two"),
    (None, "nameless"),
    (2, None),
    (3, "?!"),
]
EDGE_CASE_DOCS = [
    (1, "other two words"),
    (1, "other two words"),
    (1, "two spare words, and two"),
    (2, "words"),
    (None, "a nameless one"),
    (3, None),
    (4, ""),
    (5, "la " * 300_000),
]


def test_handles_edge_case_rows(spark):
    index = decontamination.build_temporary_index(
        add_conflicting_columns(documents(spark, EDGE_CASE_DOCS)).coalesce(1)
    )
    items_df = add_conflicting_columns(
        make_items_df(spark, [*EDGE_CASE_ITEMS, (4, "la " * 5000), (4, "la " * 5000)])
    )
    result_df = decontamination.measure_contamination(index, items_df)
    rows = values(result_df, "doc_id", "n_words", "n_hit", "n_near_hit", "item_ids")
    assert sorted(rows, key=str) == [
        (1, 3, 3, 3, [1]),
        (1, 3, 3, 3, [1]),
        (1, 5, 0, 3, []),
        (2, 1, 0, 0, []),
        (3, 0, 0, 0, []),
        (4, 0, 0, 0, []),
        (5, 300_000, 300_000, 300_000, [4]),
        (None, 3, 1, 1, []),
    ]


def test_drops_contaminated_rows_by_text_not_id(spark):
    docs_df = add_conflicting_columns(documents(spark, EDGE_CASE_DOCS[:-1]))
    clean_rows = collect_rows(
        decontamination.drop_contaminated(
            docs_df, make_items_df(spark, EDGE_CASE_ITEMS)
        )
    )
    assert conflicting_columns_preserved(clean_rows)
    assert sorted(row["doc_id"] for row in clean_rows) == [1, 2, 3, 4]


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS[:2])
    empty_df = documents(spark, [])
    assert (
        decontamination.drop_contaminated(docs_df, make_items_df(spark, [])).count()
        == 2
    )
    index = decontamination.build_temporary_index(empty_df)
    assert (
        collect_rows(
            decontamination.measure_contamination(
                index, make_items_df(spark, EDGE_CASE_ITEMS)
            )
        )
        == []
    )
