"""Retailer segmentation by deduction profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.session import run_concurrently
from claimlens.sources.storage import checkpoint

SHARE_FEATURES = {
    f"{cause.lower()}_share": cause for cause in (*rules.ROOT_CAUSES, rules.OTHER_CAUSE)
}


def segment_retailers(
    claims: DataFrame, num_segments: int = 4, num_inits: int = 3
) -> DataFrame:
    """Cluster retailers by the share of their claims under each root cause.

    K-means runs to convergence from ``num_inits`` initializations, and the best fit is kept.
    Segments are numbered in order of their lowest retailer ID.
    """
    retailers = checkpoint(
        claims.dropna(subset="retailer_id")
        .withColumn("cause", rules.root_cause_bucket())
        .groupBy("retailer_id")
        .agg(
            F.count("*").alias("claims"),
            *(
                F.expr(f"avg(int(cause = '{cause}')) AS {name}")
                for name, cause in SHARE_FEATURES.items()
            ),
        )
        .withColumn("profile", F.array(*map(F.zeroifnull, SHARE_FEATURES)))
    )
    # Initial centroids are sampled by row position, so sort to make them reproducible.
    profiles = checkpoint(retailers.groupBy("profile").count().orderBy("profile"))
    if profiles.count() <= num_segments:
        clustered_df = retailers.withColumn("prediction", F.col("profile"))
    else:
        clustered_df = _fit_best_kmeans(profiles, num_segments, num_inits).transform(
            retailers
        )
    segment_ids = (
        clustered_df.groupBy("prediction")
        .agg(F.min("retailer_id").alias("lowest_id"))
        .withColumn("segment", F.row_number().over(Window.orderBy("lowest_id")))
    )
    return clustered_df.join(segment_ids, "prediction").select(
        "retailer_id", "claims", *SHARE_FEATURES, "segment"
    )


def _fit_best_kmeans(
    profiles: DataFrame, num_segments: int, num_inits: int
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            featuresCol="profile",
            weightCol="count",
            k=num_segments,
            # Use enough initialization steps to find k distinct centroids, even with few profiles.
            initSteps=num_segments + 1,
            tol=0.0,
            maxIter=1_000,
            seed=seed,
        ).fit(profiles)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    return min(
        run_concurrently(profiles.sparkSession, fit, range(num_inits)),
        key=selection_key,
    )
