"""Logistic regression on low-cardinality features."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.stacking import union_by_name
from claimlens.sources.storage import checkpoint

NUM_HASH_FEATURES = 1 << 15

# Precision of the Gaussian prior on each coefficient. Regularizes rare feature values.
PRIOR_PRECISION = 5.0


def fit(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    id_col: str,
    tolerance: float = 1e-5,
    max_iterations: int = 1_000,
) -> PipelineModel:
    """Fit a model of the probability that the boolean ``label_col`` is true.

    String and boolean features are categorical, and null or unseen values have no effect. Rows with
    identical features are aggregated into one weighted row, so iteration cost does not grow with
    the data. Weights count distinct ``id_col`` values, so duplicate rows add no weight. Raises
    ``RuntimeError`` if the loss does not converge to within ``tolerance`` in ``max_iterations``.
    """
    weighted_df = df.groupBy(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    ).agg(F.count_distinct(id_col).alias("weight"))
    # One null-feature row per class keeps the fit well defined when a class is missing.
    placeholder_df = df.sparkSession.sql("VALUES (0d, 1L), (1d, 1L) AS (label, weight)")
    # Sort so that the floating-point sums, and therefore the model, are deterministic.
    train_df = checkpoint(
        union_by_name([weighted_df, placeholder_df]).orderBy(*weighted_df.columns)
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_PRECISION / train_df.agg(F.sum("weight")).first()[0],
        standardization=False,
        tol=tolerance,
        maxIter=max_iterations,
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    model = Pipeline(stages=[hasher, regression]).fit(train_df)
    if len(model.stages[-1].summary.objectiveHistory) > max_iterations:
        raise RuntimeError(
            f"The model of {label_col} did not converge in {max_iterations} iterations"
        )
    return model


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the positive-class probability predicted by a model from :func:`fit`."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))
