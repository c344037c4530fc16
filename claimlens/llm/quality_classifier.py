"""Interpretable quality classifier based on a sparse rule ensemble (Friedman and Popescu, 2008).

Each decision path in a small random forest trained on text metrics is a candidate rule.
L1-regularized logistic regression shrinks most rule weights to zero, and the remaining rules are
compiled into a single column expression.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.columns import let
from claimlens.llm.sampling import bounded_sample
from claimlens.llm.statistics import METRIC_NAMES, compute_metrics, text_counts
from claimlens.llm.steps import store
from claimlens.llm.trees import Condition, fit_random_forest

QUALITY_THRESHOLD = 0.3

Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])

    def score(self, text: Column) -> Column:
        """Return the probability that a text is of good quality."""

        def compute_log_odds(counts: Column) -> Column:
            metrics = compute_metrics(counts)
            terms = [
                _evaluate_rule(rule, metrics) * weight
                for rule, weight in self.weights.items()
            ]
            return sum(terms, F.lit(self.intercept))

        return 1 / (1 + F.exp(-let(text_counts(text), compute_log_odds)))


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    num_trees: int = 24,
    max_depth: int = 3,
    reg_param: float = 0.002,
) -> RuleEnsemble:
    """Fit a rule ensemble on up to ``max_rows`` documents with a ``quality`` label in ``labels``.

    Labels other than 0 and 1, or with no matching ``doc_id``, are ignored. Duplicates count once,
    and a document with both labels counts towards both classes. Unless both classes are present,
    the model is intercept-only and scores every text with the smoothed positive rate, which is 0.5
    when there are no labels.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )
    sampled_labels = bounded_sample(valid_labels.distinct(), max_rows)
    counts_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", text_counts(F.col("text")).alias("counts"))
    )
    # A doc_id can match any number of texts, so reapply the row limit after the join.
    train_df = store(
        bounded_sample(store(counts_df.distinct()), max_rows).select(
            F.col("quality").cast("double").alias("label"),
            *(
                value.alias(name)
                for name, value in compute_metrics(F.col("counts")).items()
            ),
        )
    )
    n_positive, n_negative = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    forest = (
        fit_random_forest(train_df, METRIC_NAMES, num_trees, max_depth)
        if n_positive and n_negative
        else []
    )
    rules = sorted({_simplify_path(path) for tree in forest for path in tree.paths()})
    if not rules:
        return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})

    metrics = {name: F.col(name) for name in METRIC_NAMES}
    indicators = array_to_vector(
        F.array(*(_evaluate_rule(rule, metrics) for rule in rules))
    )
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=reg_param, tol=1e-4)
    model = lasso.fit(train_df.select(indicators.alias("features"), "label"))
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the full text, so identical texts score the same regardless of id.
    Null text is scored as an empty string, for which every metric is 0. No rows are dropped.
    """
    scored_df = docs.withColumn("score", model.score(F.col("text")))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows for which :func:`score_quality` predicts 1, preserving the input schema."""
    return docs.filter(model.score(F.col("text")) >= threshold)


def _evaluate_rule(rule: Rule, metrics: Mapping[str, Column]) -> Column:
    return reduce(and_, (condition.holds(metrics) for condition in rule)).cast("double")


def _simplify_path(path: Iterable[Condition]) -> Rule:
    """Keep the last (tightest) bound for each feature and direction, in sorted order."""
    return tuple(sorted({(cond.feature, cond.above): cond for cond in path}.values()))
