"""Test text statistics, the label model, and the rule-based and classifier quality filters."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.llm import quality_classifier, quality_rules, queries
from claimlens.llm.label_model import LabelModel, fit_label_model
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    junk,
    prose,
    add_conflicting_columns,
)
from tests.support import make_df, collect_rows, read_table_rows, values

EDGE_CASE_TEXTS = [None, "", "\n \n", "a", "a b", "a a a a", "é x <b>\n\n\nx\nx\nx \n"]
EDGE_CASE_TEXTS += ["b c d " * 400_000]


def compute_reference_counts(text: str | None) -> dict[str, int]:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_echo_words": sum(a == b for a, b in zip(words, words[1:])),
    }


def generate_mixed_quality_texts(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate (doc_id, text) pairs with junk for IDs divisible by four and prose otherwise."""
    rng = random.Random(seed)
    return [
        (n, (prose if n % 4 else junk)(rng, rng.randint(60, 300))) for n in range(count)
    ]


def make_labels_df(spark, rows):
    return make_df(
        spark,
        "doc_id long, quality int",
        [{"doc_id": i, "quality": q} for i, q in rows],
    )


def fit_and_apply_rules(docs):
    counts_df = quality_rules.with_text_counts(docs)
    return quality_rules.apply_rules(counts_df, quality_rules.fit_rules(counts_df))


def test_text_counts_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aé#  \n\r", k=rng.randint(0, 60))) for _ in range(300)
    ]
    texts += EDGE_CASE_TEXTS
    for row in collect_rows(
        quality_rules.with_text_counts(documents(spark, enumerate(texts)))
    ):
        assert (
            compute_reference_counts(row["text"]).items() <= row["counts"].items()
        ), row["doc_id"]


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array(
        [(0.95, 0.6), (0.9, 0.9), (0.7, 0.8), (0.6, 0.55), (0.85, 0.75)]
    )
    is_positive = rng.random((60_000, 1)) < 0.7
    is_correct = rng.random((60_000, 5)) < np.where(
        is_positive, accuracies[:, 0], accuracies[:, 1]
    )
    votes = np.where(is_correct == is_positive, 1, -1) * (rng.random((60_000, 5)) < 0.8)
    initial_model = LabelModel(0.5, dict.fromkeys("abcde", (0.7, 0.7)))
    model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), initial_model
    )
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert np.array(list(model.accuracies.values())) == pytest.approx(
        accuracies, abs=0.02
    )


def test_rules_drop_junk_but_tolerate_single_violation(spark):
    unterminated = prose(random.Random(1), 200).rstrip(".")
    result = fit_and_apply_rules(
        documents(spark, [*generate_mixed_quality_texts(0, 200), (201, unterminated)])
    )
    assert all(
        is_kept == bool(doc_id % 4)
        for doc_id, is_kept in values(result, "doc_id", "kept")
    )
    assert values(result.filter("doc_id = 201"), "objections") == [
        ["closed_line_share"]
    ]


def test_rules_retain_all_documents_in_clean_corpus(spark):
    clean_rows = [row for row in generate_mixed_quality_texts(2, 100) if row[0] % 4]
    assert all(values(fit_and_apply_rules(documents(spark, clean_rows)), "kept"))


def test_rules_handle_edge_case_rows(spark):
    valid_text = prose(random.Random(3), 50)
    rows = [
        (None, valid_text),
        (1, valid_text),
        (1, valid_text),
        (2, valid_text.split(" ", 1)[1]),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 3)
    result = fit_and_apply_rules(
        add_conflicting_columns(documents(spark, rows), "kept", "votes")
    )
    assert values(result, "kept") == [True] * 3 + [False] * (len(rows) - 3)
    assert set(values(result, "votes", "`a.b`")) == {("votes", "a.b")}
    assert collect_rows(fit_and_apply_rules(documents(spark, []))) == []


def test_rules_agree_with_unseen_labels(spark, sample_dir):
    results = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_verdicts(spark, sample_dir))
    }
    for doc in read_table_rows(sample_dir, "documents"):
        counts, row = compute_reference_counts(doc["text"]), results[doc["doc_id"]]
        assert all(row[name] == counts[name] for name in counts.keys() & row.keys())
        too_repetitive = 2 * counts["n_repeat_words"] > counts["n_words"]
        assert row["base_failed"] == (counts["n_words"] < 50 or too_repetitive)
    labeled = [
        (results[row["doc_id"]], row["quality"])
        for row in read_table_rows(sample_dir, "labels")
    ]
    assert (
        np.mean(
            [row["kept"] == label for row, label in labeled if not row["base_failed"]]
        )
        > 0.99
    )


@pytest.fixture(scope="module")
def ensemble(spark):
    edge_cases = [(None, 1), (1, None), (2, 7), (3, 1), (5, 0), (9999, 0)]
    labels = make_labels_df(
        spark, [(n, int(n % 4 > 0)) for n in range(400)] + edge_cases
    )
    docs = add_conflicting_columns(
        documents(spark, generate_mixed_quality_texts(4, 400)), "quality", "label"
    )
    return quality_classifier.fit_rule_ensemble(
        docs, add_conflicting_columns(labels, "text"), max_rows=300
    )


def test_sparse_ensemble_classifies_unseen_texts(spark, ensemble):
    assert 0 < len(ensemble.weights) < 60
    assert str(ensemble).count(" if ") == len(ensemble.weights)
    filtered = quality_classifier.filter_by_quality(
        documents(spark, generate_mixed_quality_texts(5, 200)), ensemble
    )
    assert len(set(values(filtered, "doc_id")) ^ {n for n in range(200) if n % 4}) <= 2


def test_scoring_handles_edge_case_rows(spark, ensemble):
    docs = documents(
        spark, [(None, "a"), (7, "a"), (7, "a"), *enumerate(EDGE_CASE_TEXTS)]
    )
    rows = collect_rows(
        quality_classifier.score_quality(
            add_conflicting_columns(docs, "score"), ensemble
        )
    )
    assert conflicting_columns_preserved(rows) and len(rows) == 3 + len(EDGE_CASE_TEXTS)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    assert rows[0]["score"] == rows[1]["score"] == rows[2]["score"]
    assert rows[3]["score"] == rows[4]["score"]
    assert (
        collect_rows(quality_classifier.score_quality(documents(spark, []), ensemble))
        == []
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (2, 1)], 0.5)]
)
def test_degenerate_training_data_yields_constant_score(spark, labels, score):
    docs = documents(spark, [(1, "same"), (2, "same"), (3, None)])
    model = quality_classifier.fit_rule_ensemble(docs, make_labels_df(spark, labels))
    scores = values(quality_classifier.score_quality(docs, model), "score")
    assert scores == pytest.approx([score] * 3)


def test_classifier_recall_on_held_out_labels(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    held_out = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert held_out.join(queries.training_labels(spark, sample_dir), "doc_id").isEmpty()
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    recalls = values(
        held_out.groupBy("quality").agg(F.avg(is_correct).alias("recall")), "recall"
    )
    assert len(recalls) == 2 and min(recalls) >= 0.9
