"""Weakly supervised quality filtering: rules vote, and their agreement estimates their accuracy.

No labels are needed. A text that fails a single rule is still kept if others vote in its favour.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.label_model import LabelModel, fit_label_model
from claimlens.llm.statistics import compute_metrics, text_counts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """Votes 1 for a metric within ``typical``, -1 outside ``tolerated``, otherwise 0 (abstain)."""

    typical: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self, metric: Column) -> Column:
        positive_vote = F.when(metric.between(*self.typical), 1)
        return positive_vote.when(metric.between(*self.tolerated), 0).otherwise(-1)


# Expected ranges for ordinary prose. Eleven rules give at most 177,147 distinct vote patterns.
RULES = {
    "word_length": Rule(typical=(3.5, 7), tolerated=(3, 8)),
    "lower_share": Rule(typical=(0.88, 1), tolerated=(0.8, 1)),
    "digit_share": Rule(typical=(0, 0.1), tolerated=(0, 0.25)),
    "symbol_rate": Rule(typical=(0, 0.03), tolerated=(0, 0.1)),
    "pause_rate": Rule(typical=(0.04, 0.35), tolerated=(0.01, 0.5)),
    "exclamation_rate": Rule(typical=(0, 0.03), tolerated=(0, 0.1)),
    "stop_word_share": Rule(typical=(0.12, 0.6), tolerated=(0.06, 0.7)),
    "top_word_share": Rule(typical=(0, 0.15), tolerated=(0, 0.25)),
    "repeat_share": Rule(typical=(0, 0.15), tolerated=(0, 0.3)),
    "closed_line_share": Rule(typical=(0.6, 1), tolerated=(0.25, 1)),
    "dup_line_share": Rule(typical=(0, 0.1), tolerated=(0, 0.3)),
}

# Initial parameters: good text passes nearly every rule, but low-quality text fails only some.
DEFAULT_LABEL_MODEL = LabelModel(
    prior=0.8, accuracies=dict.fromkeys(RULES, (0.97, 0.3))
)


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add or replace ``counts``, the :func:`text_counts` struct used by the rest of this module.

    Materialize the result before fitting and applying the rules to scan the texts only once.
    """
    return docs.withColumn("counts", text_counts(F.col("text")))


def fit_rules(counts_df: DataFrame) -> LabelModel:
    """Estimate rule accuracies from the votes on all rows, including duplicates.

    Returns ``DEFAULT_LABEL_MODEL`` for empty input.
    """
    votes = F.array(*_compute_rule_votes(F.col("counts")).values())
    vote_counts = sorted(
        counts_df.select(votes.alias("votes")).groupBy("votes").count().collect()
    )
    return fit_label_model(
        [row[0] for row in vote_counts],
        [row[1] for row in vote_counts],
        DEFAULT_LABEL_MODEL,
    )


def apply_rules(
    counts_df: DataFrame, model: LabelModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``objections``, ``quality_probability``, ``base_failed`` and ``kept``.

    ``objections`` lists the rules that vote against a text. A text fails the base checks if it has
    fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEAT_PERCENT`` percent of its words are in
    repeated trigrams. ``kept`` is true if it passes the base checks and its probability is at least
    ``threshold``. For null or empty text, all rules abstain and the base checks fail. No rows are
    dropped, regardless of id or length.
    """
    counts = F.col("counts")
    votes = _compute_rule_votes(counts)
    probability = model.probability(votes)
    base_failed = (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    failed_rules = [F.when(vote < 0, name) for name, vote in votes.items()]
    return counts_df.withColumns(
        {
            "objections": F.array_compact(F.array(*failed_rules)),
            "quality_probability": probability,
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= threshold),
        }
    )


def _compute_rule_votes(counts: Column) -> dict[str, Column]:
    metrics = compute_metrics(counts)
    return {
        name: F.when(counts["n_words"] > 0, rule.vote(metrics[name])).otherwise(0)
        for name, rule in RULES.items()
    }
