"""Spark ML random forests converted to plain Python trees that compile to column expressions."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.sources.storage import scratch_folder


@dataclass(frozen=True, order=True)
class Condition:
    """A split condition: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features: Mapping[str, Column]) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Tree:
    """A decision tree node with its positive-class fraction and two branches (none for a leaf)."""

    share: float
    branches: tuple[tuple[Condition, "Tree"], ...] = ()

    def prediction(self, features: Mapping[str, Column]) -> Column:
        """Return the positive-class fraction of the leaf that each row reaches."""
        if not self.branches:
            return F.lit(self.share)
        (condition, left), (_, right) = self.branches
        when_left = F.when(condition.holds(features), left.prediction(features))
        return when_left.otherwise(right.prediction(features))

    def paths(self) -> Iterator[tuple[Condition, ...]]:
        """Yield the decision path from this node to each of its descendants."""
        for condition, child in self.branches:
            yield (condition,)
            yield from ((condition, *subpath) for subpath in child.paths())


def fit_random_forest(
    train_df: DataFrame, feature_cols: Sequence[str], num_trees: int, max_depth: int
) -> list[Tree]:
    """Fit ``num_trees`` trees to a 0/1 ``label``. Requires non-empty input and no null features."""
    vectors_df = train_df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"), "label"
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=512, seed=0
    )
    spark = train_df.sparkSession
    # PySpark does not expose a fitted forest's nodes, so read them from the saved model.
    with scratch_folder(spark, "forest") as folder:
        classifier.fit(vectors_df).save(f"{folder}/model")
        node_rows = spark.read.parquet(f"{folder}/model/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}

    def build_tree(tree_id: int, node_id: int) -> Tree:
        node = nodes[tree_id, node_id]
        positive_fraction = sum(node.impurityStats[1:]) / (
            sum(node.impurityStats) or 1.0
        )
        if node.leftChild < 0:
            return Tree(positive_fraction)
        feature = feature_cols[node.split.featureIndex]
        threshold = node.split.leftCategoriesOrThreshold[0]
        left = Condition(feature, False, threshold), build_tree(tree_id, node.leftChild)
        right = Condition(feature, True, threshold), build_tree(
            tree_id, node.rightChild
        )
        return Tree(positive_fraction, (left, right))

    return [build_tree(tree_id, 0) for tree_id in range(num_trees)]
