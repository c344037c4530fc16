"""Weakly supervised PII detection using only built-in Spark functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each one.
Expectation-maximisation estimates labeler accuracies from their agreement across the corpus. The
resulting span probabilities are used as soft labels to train a logistic regression classifier,
which also uses each span's PII kind and surface features (Ratner et al., 2016).
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.columns import any_word_pattern, let, located_matches, text_or_empty
from claimlens.llm.label_model import LabelModel, fit_label_model, sigmoid
from claimlens.llm.pii_kinds import (
    CERTAIN_KINDS,
    COUNTER_CUES,
    KINDS,
    NON_PERSON_WORDS,
    PiiKind,
)

# Prior accuracy of each labeler, before fitting on the corpus.
LABELER_ACCURACIES = {
    "checksum": 0.95,
    "telling_shape": 0.85,
    "repeated_word": 0.9,
    "in_gazetteer": 0.85,
    "not_in_gazetteer": 0.7,
    "names_a_thing": 0.95,
    "cue": 0.85,
    "no_cue": 0.7,
    "counter_cue": 0.9,
}

# Additional classifier features, each defined by a match field and a regex to search for in it.
SPAN_FEATURES = {
    "after_label": ("before", r"[:=] ?\z"),
    "opens_sentence": ("before", r"(?:[.!?] |\n)\z"),
    "long": ("value", "^.{24}"),
}

SIGNALS = (*LABELER_ACCURACIES, *SPAN_FEATURES)

# Summation order of a span's terms. Through rounding, it affects the probability's last digit.
_COMMON_SIGNALS = ("repeated_word", "names_a_thing", "cue", "counter_cue")
_SUM_ORDER = (
    *_COMMON_SIGNALS,
    *(name for name in SIGNALS if name not in _COMMON_SIGNALS),
)

_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic span classifier: log odds are a per-kind bias plus a weighted sum of ``SIGNALS``."""

    labelers: LabelModel
    biases: Mapping[str, float]
    weights: Mapping[str, float]

    def probability(self, span: Column) -> Column:
        """Return the probability that a span from :func:`proposed_spans` is PII."""
        bias = F.lit([self.biases[kind.name] for kind in KINDS])[span["kind"]]
        terms = [
            span["signals"][SIGNALS.index(name)] * self.weights[name]
            for name in _SUM_ORDER
        ]
        return 1 / (1 + F.exp(-sum(terms, bias)))


def proposed_spans() -> Column:
    """Return the candidate PII spans in ``text``, without their matched values.

    Each span has a ``start``, an ``end``, a ``kind`` (an index into ``KINDS``) and ``signals``.
    This search dominates the cost of both fitting and detection. To run both on the same corpus,
    materialise this column and pass its name to each as ``proposals``.
    """

    def build_span(kind: PiiKind, match: Column) -> Column:
        signals = _extract_signals(kind, match)
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.array(*(signals.get(name, F.lit(0)) for name in SIGNALS)).alias(
                "signals"
            ),
        )

    return _map_proposed_spans(text_or_empty(), build_span)


def fit_span_classifier(
    docs: DataFrame, proposals: str | None = None
) -> SpanClassifier:
    """Fit a classifier on all candidate spans in ``docs``. If there are none, all weights are 0.

    Only counts grouped by kind and signals are collected to the driver, a few thousand at most.
    ``proposals`` names a precomputed :func:`proposed_spans` column to use instead of the text.
    """
    candidates = docs.select(F.inline(proposals or proposed_spans()))
    count_rows = sorted(candidates.groupBy("kind", "signals").count().collect())
    one_hot_kinds = np.eye(len(KINDS))[[row["kind"] for row in count_rows]]
    signals = np.array([row["signals"] for row in count_rows]).reshape(-1, len(SIGNALS))
    counts = np.array([row["count"] for row in count_rows], float)

    votes = signals[:, : len(LABELER_ACCURACIES)]
    prior = LabelModel(
        0.5, {name: (value, value) for name, value in LABELER_ACCURACIES.items()}
    )
    label_model = fit_label_model(votes, counts, prior, balanced=True)
    weights = _fit_logistic(
        np.hstack((signals, one_hot_kinds)), label_model.probabilities(votes), counts
    )
    biases = dict(zip((kind.name for kind in KINDS), weights[len(SIGNALS) :]))
    return SpanClassifier(label_model, biases, dict(zip(SIGNALS, weights)))


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier,
    threshold: float = 0.5,
    proposals: str | None = None,
) -> DataFrame:
    """Add or replace ``spans``: each detection's ``kind``, ``start``, ``end`` and ``probability``.

    Spans are ordered by ``KINDS``, then by position. ``CERTAIN_KINDS`` spans are always kept, and
    others only if their probability exceeds ``threshold``. Only spans of different kinds can
    overlap. Null and empty texts have no spans. Each row is searched in full and independently,
    regardless of its id. ``proposals`` names a precomputed :func:`proposed_spans` column to use
    instead of the text.
    """

    def score_span(span: Column) -> Column:
        return F.struct(
            F.lit([kind.name for kind in KINDS])[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            classifier.probability(span).alias("probability"),
        )

    spans = F.transform(proposals or proposed_spans(), score_span)
    return docs.withColumn(
        "spans",
        F.filter(
            spans, lambda span: is_certain(span) | (span["probability"] > threshold)
        ),
    )


def is_certain(span: Column) -> Column:
    """Return whether the span's kind is in ``CERTAIN_KINDS``."""
    return span["kind"].isin([kind.name for kind in CERTAIN_KINDS])


def _map_proposed_spans(
    text: Column, map_fn: Callable[[PiiKind, Column], Column]
) -> Column:
    """Apply ``map_fn`` to every candidate span and return the results as a single array."""

    def map_matches(kind: PiiKind, has_digits: Column) -> Column:
        prefilter = (
            has_digits & kind.marker(text) if kind.has_digits else kind.marker(text)
        )
        matches = F.when(prefilter, located_matches(text, kind.pattern))
        if kind in CERTAIN_KINDS and kind.check:
            matches = F.filter(matches, lambda match: kind.check(match["value"]))
        return F.transform(matches, lambda match: map_fn(kind, match))

    spans_by_kind = let(
        text.rlike("[0-9]"),
        lambda has_digits: F.array(*(map_matches(k, has_digits) for k in KINDS)),
    )
    return F.flatten(F.array_compact(spans_by_kind))


def _extract_signals(kind: PiiKind, match: Column) -> dict[str, Column]:
    """Return a match's votes and features, omitting labelers that always abstain on its kind."""

    def regex_flag(field: str, pattern: str) -> Column:
        return match[field].rlike(pattern).cast("int")

    signals = {
        "repeated_word": -regex_flag("value", r"(?<!\p{L})(\p{L}++) \1(?!\p{L})"),
        "names_a_thing": -regex_flag("value", any_word_pattern(NON_PERSON_WORDS) + "$"),
        "cue": regex_flag("before", any_word_pattern(kind.cues) + r"[^\n]{0,20}\z"),
        "counter_cue": -regex_flag(
            "before", any_word_pattern(COUNTER_CUES) + r"[^\n]{0,10}\z"
        ),
    }
    if kind.check:
        signals["checksum"] = F.when(kind.check(match["value"]), 1).otherwise(-1)
    if kind.shape:
        signals["telling_shape"] = regex_flag("value", kind.shape)
    if kind.listed:
        signals["in_gazetteer"] = regex_flag("value", kind.listed)
        signals["not_in_gazetteer"] = signals["in_gazetteer"] - 1
    if kind.ambiguous:
        signals["no_cue"] = signals["cue"] - 1
    return signals | {
        name: regex_flag(*feature) for name, feature in SPAN_FEATURES.items()
    }


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit ridge logistic regression on soft labels by Newton's method, weighted by ``counts``."""
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        predicted = sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (predicted - targets)) + _RIDGE_PENALTY * weights
        )
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights.tolist()
