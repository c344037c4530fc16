"""Test the corpus pipeline on synthetic documents, with a case injected for each stage."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimlens.llm import pieces
from claimlens.llm.vocabulary import load_vocabulary
from claimlens.sources import storage
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    junk,
    prose,
    add_conflicting_columns,
)
from tests.support import make_df, collect_rows

RNG = random.Random(0)
CLEAN_DOCS = {doc_id: prose(RNG, RNG.randint(60, 200)) for doc_id in range(80)}
JUNK_DOCS = {doc_id: junk(RNG, 100) for doc_id in range(100, 160)}
FOOTER, OWN, UNNAMED, QUESTION = (prose(RNG, size) for size in (12, 80, 80, 20))
LONG_TEXT = prose(RNG, 50_000)
INJECTED_DOCS = [
    (200, f"{prose(RNG, 80)}\n{FOOTER}"),
    (201, f"{OWN}\n{FOOTER[1:]}"),
    (202, CLEAN_DOCS[0]),
    (203, CLEAN_DOCS[1].replace(" ", "  ")),
    (204, f"{prose(RNG, 80)} {QUESTION}"),
    (205, LONG_TEXT),
    (2, CLEAN_DOCS[2]),
    (None, UNNAMED),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, [*CLEAN_DOCS.items(), *JUNK_DOCS.items(), *INJECTED_DOCS])
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in CLEAN_DOCS)}
        for doc_id in CLEAN_DOCS | JUNK_DOCS
    ]
    tables = {
        "documents": add_conflicting_columns(docs, "score", "removed_lines"),
        "labels": make_df(spark, "doc_id long, quality int", labels),
        "benchmark": make_df(
            spark, "item_id long, text string", [{"item_id": 1, "text": QUESTION}]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir)
    rows = collect_rows(
        result.withColumn("back", pieces.decode(F.col("piece_ids"), load_vocabulary()))
    )
    expected = CLEAN_DOCS | {
        200: INJECTED_DOCS[0][1],
        201: OWN,
        205: LONG_TEXT,
        None: UNNAMED,
    }
    assert sorted((row["doc_id"] for row in rows), key=str) == sorted(expected, key=str)
    assert conflicting_columns_preserved(rows)
    for row in rows:
        assert row["back"] == row["text"] == expected[row["doc_id"]]
        assert (row["n_chars"], row["n_pieces"]) == (
            len(row["text"]),
            len(row["piece_ids"]),
        )
        assert (row["score"], row["removed_lines"]) == ("score", "removed_lines")


def test_retains_only_latest_stage_output_on_disk(spark, data_dir, monkeypatch):
    def list_tables() -> set[str]:
        return set(storage.list_names(spark, storage.shared_folder(spark)))

    def record_table_count(spark, docs, data_dir):
        table_counts.append(len(list_tables() - initial_tables))
        return docs

    initial_tables, table_counts = list_tables(), []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("unchanged", record_table_count)] * 4
    )
    result = corpus_pipeline.run(spark, data_dir)
    assert [*table_counts, len(list_tables() - initial_tables)] == [0, 1, 1, 1, 1]
    assert result.count() == len(CLEAN_DOCS) + len(JUNK_DOCS) + len(INJECTED_DOCS)


def test_removes_long_near_duplicate_lines(spark):
    words = OWN.split()
    near_duplicate = " ".join([*words[:40], "exchanged", *words[41:]])
    docs = documents(
        spark, [(1, OWN), (2, f"{near_duplicate}\n{FOOTER}"), (3, near_duplicate)]
    )
    rows = collect_rows(corpus_pipeline.remove_repeated_lines(spark, docs, ""))
    assert {row["doc_id"]: row["text"] for row in rows} == {1: OWN, 2: FOOTER}


@pytest.mark.parametrize(
    ("rows", "counts"),
    [([], [0] * 5), ([(900, None), (901, ""), (None, None)], [3, 3, 1, 1, 1])],
)
def test_stages_handle_empty_and_null_input(spark, data_dir, rows, counts):
    docs = documents(spark, rows)
    for (name, stage), expected_count in zip(
        corpus_pipeline.STAGES, counts, strict=True
    ):
        assert docs.columns == ["doc_id", "text"]
        docs = stage(spark, docs, data_dir)
        assert len(collect_rows(docs)) == expected_count, name
