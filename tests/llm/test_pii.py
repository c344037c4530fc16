"""Test PII detection. All names, numbers and addresses are synthetic."""

import hashlib
import random
import re
from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from claimlens.llm import pii, queries
from claimlens.llm.columns import located_matches
from claimlens.llm.pii_kinds import KINDS, TITLES
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    uses_python_udf,
    add_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows, values


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}

PII_EXAMPLES = [
    ("Please ask {} about it.", "person", "Mary Johnson"),
    ("We met {} there.", "person", "Dr. Zorblat Quennix"),
    ("Hello, my name is {}.", "person", "Zorblat Quennix"),
    ("Contact {} today.", "person", "John Q. Smith"),
    ("Call {} after six.", "local_phone", "(202) 555-0143"),
    ("SSN: {}", "national_id", "078-05-1120"),
    ("Pay to {} by Friday.", "bank_account", "GB82 WEST 1234 5698 7654 32"),
    ("They were born on {}.", "birth_date", "1984-03-09"),
    ("The family lives at {}, upstairs.", "address", "12 Invented Street"),
    ("Write to {} soon.", "spelled_email", "kim [at] example [dot] org"),
]
NON_PII_TEXTS = [
    "This is under the General Public License, as before.",
    "The report of 2021-04-05 lists 300 Happy Little Trees.",
    "Order 123456789 and invoice 202-555-0143 were paid.",
    "Code ZZ00 ABCD 1234 5678 means nothing.",
    "They sailed past Lake Martin Park and saw Blue Whales.",
    "It is available at example.com, or at least it was.",
]


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_detected_spans(docs, classifier) -> list[list[tuple[str, int, int]]]:
    detected = values(pii.find_personal_data(docs, classifier), "spans")
    return [[tuple(span[:3]) for span in spans] for spans in detected]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        template.format(value) for template, _, value in PII_EXAMPLES
    ] + NON_PII_TEXTS
    return documents(spark, enumerate(texts))


@pytest.fixture(scope="module")
def classifier(corpus):
    return pii.fit_span_classifier(corpus)


def test_classifier_detects_pii_without_false_positives(corpus, classifier):
    expected = [
        [(kind, start := template.index("{"), start + len(value))]
        for template, kind, value in PII_EXAMPLES
    ]
    assert collect_detected_spans(corpus, classifier) == expected + [[]] * len(
        NON_PII_TEXTS
    )
    assert not uses_python_udf(pii.find_personal_data(corpus, classifier))


def test_contradicted_labeler_gets_low_estimated_accuracy(spark):
    texts = ["order by phone +1 202 555 0143"] * 200
    accuracies = pii.fit_span_classifier(
        documents(spark, enumerate(texts))
    ).labelers.accuracies
    assert (
        accuracies["counter_cue"][0]
        < 0.5
        < pii.LABELER_ACCURACIES["cue"]
        < accuracies["cue"][0]
    )


def test_rule_based_kinds_match_reference_patterns(spark, classifier):
    rng = random.Random(0)
    parts = [
        *"a_.@+- (é😀\n",
        "b.c",
        "@x.y",
        "7",
        "0255.",
        "1.2.",
        "256",
        "4111",
        "1111 1111 1111",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(3000)]
    detected = collect_detected_spans(documents(spark, enumerate(texts)), classifier)
    rule_spans = [
        [span for span in spans if span[0] in REFERENCE_PII_RULES] for spans in detected
    ]
    assert rule_spans == [find_reference_spans(text) for text in texts]
    assert {span[0] for spans in rule_spans for span in spans} == set(
        REFERENCE_PII_RULES
    )


def test_skips_regex_search_for_text_without_markers(spark, classifier, monkeypatch):
    def failing_search(text, pattern):
        return located_matches(F.raise_error(text).cast("string"), pattern)

    monkeypatch.setattr(pii, "located_matches", failing_search)
    texts = [
        "We met at noon. It was not late (yet), and 12 of 3.5 or 1984 were left.",
        "",
        None,
    ]
    assert collect_detected_spans(documents(spark, enumerate(texts)), classifier) == [
        [],
        [],
        [],
    ]
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        collect_detected_spans(documents(spark, [(1, "a@b.c")]), classifier)


def test_marker_prefilter_preserves_all_spans(spark, classifier, monkeypatch):
    rng = random.Random(0)
    seeds = [
        *(value for _, _, value in PII_EXAMPLES),
        *(f"{title}{dot} Quennix" for title in TITLES for dot in ("", ".")),
        *(
            "a@b.c",
            "1.22.3.4",
            "+12345678",
            "4111111111111111",
            " ".join("4111111111111111"),
        ),
        *("k(AT)x.y", "k AT x DOT y", "k at x.y(Dot)z", "k[aT) x.y", "k at x [dot] y"),
        *(
            "(20)555.0143",
            "20 555 0143",
            "078051120",
            "078 05 1120",
            "GB82WEST1234",
            "9/3.1984",
        ),
        *("1 Éa Öb", "Éa-Öb Ça", "𝐀𝐛 𝐂𝐝", "Aa Q. Bb"),
    ]

    def mutate(text: str) -> str:
        pos = rng.randrange(len(text))
        return (
            text[:pos]
            + rng.choice(["", *" .-/()[]\n7aTé😀"])
            + text[pos + rng.randint(0, 1) :]
        )

    texts = [None, "", *seeds, *(mutate(seed) for seed in seeds for _ in range(40))]
    docs = documents(spark, [(n % 7 or None, text) for n, text in enumerate(texts)])
    detected = values(pii.find_personal_data(docs, classifier, threshold=0), "spans")
    assert {span["kind"] for spans in detected for span in spans} == {
        kind.name for kind in KINDS
    }

    no_prefilter = {
        kind: replace(kind, marker=lambda text: F.lit(True)) for kind in KINDS
    }
    monkeypatch.setattr(
        pii, "CERTAIN_KINDS", [no_prefilter[kind] for kind in pii.CERTAIN_KINDS]
    )
    monkeypatch.setattr(pii, "KINDS", list(no_prefilter.values()))
    assert detected == values(
        pii.find_personal_data(docs, classifier, threshold=0), "spans"
    )


def test_handles_edge_case_rows(spark):
    long_texts = [
        "a" * 500_000,
        "1 " * 250_000,
        "x@" + "y." * 100_000,
        "1.2.3.4, " * 20_000,
    ]
    rows = [
        (None, "a@b.c"),
        (1, "a@b.c"),
        (1, "a@b.c"),
        (2, None),
        (3, ""),
        *enumerate(long_texts, 4),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "spans", "kind")
    actual = collect_rows(pii.find_personal_data(docs, pii.fit_span_classifier(docs)))
    assert conflicting_columns_preserved(actual)
    assert [len(row["spans"]) for row in actual] == [1, 1, 1, 0, 0, 0, 0, 1, 20_000]
    assert actual[-1]["spans"][-1]["end"] == len(long_texts[-1]) - 2


def test_untrained_classifier_detects_only_rule_based_kinds(spark):
    empty_df = documents(spark, [])
    untrained = pii.fit_span_classifier(empty_df)
    assert collect_detected_spans(empty_df, untrained) == []
    assert collect_detected_spans(
        documents(spark, [(1, "a@b.c Mary Johnson")]), untrained
    ) == [[("email", 0, 5)]]


def test_query_searches_text_once_per_kind(spark, corpus, tmp_path, monkeypatch):
    edge_cases = [
        (None, "a@b.c"),
        (1, "Mary Johnson"),
        (1, "Mary Johnson"),
        (2, None),
        (3, ""),
    ]
    docs = corpus.union(documents(spark, edge_cases))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    detected = pii.find_personal_data(docs, pii.fit_span_classifier(docs))
    expected = [
        (doc_id, ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans))
        for doc_id, spans in values(detected, "doc_id", "spans")
    ]

    search_spy = Mock(wraps=located_matches)
    monkeypatch.setattr(pii, "located_matches", search_spy)
    result = queries.personal_data(spark, str(tmp_path))
    assert Counter(values(result, "doc_id", "spans")) == Counter(expected)
    assert search_spy.call_count == len(KINDS)
    assert not any("documents.parquet" in file for file in result.inputFiles())


def test_query_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.personal_data(spark, str(tmp_path)).collect() == []


def test_query_on_generated_documents(spark, sample_dir):
    expected = []
    for doc in read_table_rows(sample_dir, "documents"):
        spans = find_reference_spans(doc["text"])
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append((doc["doc_id"], *counts, digest, serialized))
    assert (
        sorted(map(tuple, queries.personal_data(spark, sample_dir).collect()))
        == expected
    )
