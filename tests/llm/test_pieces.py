"""Test subword sampling against exhaustive enumeration and check lossless round trips."""

import math
import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from claimlens.llm import pieces, queries
from claimlens.llm.vocabulary import DEFAULT_MODEL, load_vocabulary
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import make_df, collect_rows, values


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def enumerate_segmentations(model, text: str) -> list[tuple[int, ...]]:
    if not text:
        return [()]
    splits = [(model.piece_to_id(text[:n]), text[n:]) for n in range(1, len(text) + 1)]
    in_vocab = [(head, rest) for head, rest in splits if not model.is_unknown(head)]
    return [
        (head, *tail)
        for head, rest in in_vocab
        for tail in enumerate_segmentations(model, rest)
    ]


def test_samples_match_exact_distribution(spark, vocabulary, model):
    paths = enumerate_segmentations(model, "▁there▁é")
    weights = {
        path: math.exp(0.15 * vocabulary.scores[list(path)].sum()) for path in paths
    }
    docs = spark.range(60_000).selectExpr("id AS doc_id", "'there é' AS text")
    encoded = pieces.encode_documents(docs, vocabulary, smoothing=0.15)
    observed = Counter(
        {tuple(ids): n for ids, n in encoded.groupBy("piece_ids").count().collect()}
    )
    assert len(observed) > 20 and set(observed) <= set(paths)
    for path, weight in weights.items():
        expected = 60_000 * weight / sum(weights.values())
        assert abs(observed[path] - expected) < 5 * math.sqrt(expected) + 2


def test_high_smoothing_exponent_selects_best_segmentation(spark, vocabulary, model):
    best = max(
        enumerate_segmentations(model, "▁unthinkably"),
        key=lambda p: vocabulary.scores[list(p)].sum(),
    )
    encoded = pieces.encode_documents(
        documents(spark, [(1, "unthinkably")]), vocabulary, 500
    )
    assert values(encoded, "piece_ids") == [list(best)]


def test_encoding_depends_on_key_and_seed_but_not_partitioning(spark, vocabulary):
    text = prose(random.Random(0), 100)
    docs = documents(spark, [(doc_id, text) for doc_id in range(40)])

    def sample_piece_ids(df, seed):
        encoded = pieces.encode_documents(df, vocabulary, seed=seed)
        return [tuple(ids) for _, ids in sorted(values(encoded, "doc_id", "piece_ids"))]

    baseline = sample_piece_ids(docs.coalesce(1), 0)
    assert baseline == sample_piece_ids(docs.repartition(5), 0)
    assert len({*baseline, *sample_piece_ids(docs, 1)}) == 80


def test_edge_case_rows_round_trip_losslessly(spark, vocabulary, model):
    rng = random.Random(1)
    texts = [None, "", " ", "  a\t\r\n b  ", "▁ <s> <0x41> ﬁ \0", "😀𝔘梦é", " " * 5000]
    texts += ["a" * 500_000, prose(rng, 400_000)]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(200)) for _ in range(20)
    ]
    docs = documents(
        spark, [(None, "no id"), (0, "twice"), (0, "twice"), *enumerate(texts, 1)]
    )
    encoded = pieces.encode_documents(
        add_conflicting_columns(docs, "piece_ids"), vocabulary
    )
    rows = collect_rows(
        encoded.withColumn("decoded", pieces.decode(F.col("piece_ids"), vocabulary))
    )
    assert conflicting_columns_preserved(rows) and len(rows) == 3 + len(texts)
    assert all(row["decoded"] == row["text"] for row in rows)
    assert [row["piece_ids"] for row in rows[2:5]] == [rows[1]["piece_ids"], None, []]
    assert all(
        model.decode(row["piece_ids"]) == row["text"] for row in rows if row["text"]
    )
    assert collect_rows(pieces.encode_documents(documents(spark, []), vocabulary)) == []


def test_encoding_is_independent_of_long_run_threshold(spark, vocabulary, monkeypatch):
    letters = "".join(random.Random(2).choices("aert", k=3000))
    texts = [
        "a" * 3000,
        "a" * 3000,
        " " * 2000,
        f"some words {letters} and {letters} é",
        "short",
    ]
    docs = documents(spark, enumerate(texts)).coalesce(1)
    encodings = []
    for run_bytes in (0, 1024, 10_000):
        monkeypatch.setattr(pieces, "_RUN_BYTES", run_bytes)
        encodings.append(values(pieces.encode_documents(docs, vocabulary), "piece_ids"))
    assert encodings[0] == encodings[1] == encodings[2]
    assert encodings[0][0] != encodings[0][1]


def test_decode_handles_special_and_invalid_ids(spark, vocabulary, model):
    word_id = model.piece_to_id("▁word")
    lead_byte_id = model.piece_to_id("<0xC3>")
    inputs = [
        [model.bos_id(), word_id, model.eos_id()],
        [word_id, None, -5, 10**6, lead_byte_id],
    ]
    df = make_df(spark, "ids array<int>", [{"ids": ids} for ids in inputs])
    decoded = df.select(pieces.decode(F.col("ids"), vocabulary).alias("text"))
    assert values(decoded, "text") == ["word", "word" + "\ufffd" * 4]


def test_query_on_generated_documents(spark, sample_dir):
    result = queries.sampled_pieces(spark, sample_dir)
    doc_count = queries.read_table(spark, sample_dir, "documents").count()
    assert result.filter("lossless AND n_pieces > 0").count() == doc_count
