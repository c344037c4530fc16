"""Input size checks used to choose between a simple query plan and a scalable one."""

from pyspark.sql import DataFrame

from claimlens.sources.storage import materialize

SMALL_INPUT_CONF_KEY = "spark.claimlens.smallInputBytes"
SMALL_INPUT_BYTES = 2 << 20

BROADCAST_DIMENSION_CONF_KEY = "spark.claimlens.broadcastDimensionBytes"
BROADCAST_DIMENSION_BYTES = 32 << 20


def is_small(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is small enough that Spark reads it in a single task."""
    max_bytes = int(
        df.sparkSession.conf.get(SMALL_INPUT_CONF_KEY, str(SMALL_INPUT_BYTES))
    )
    return _estimated_bytes(df) <= max_bytes


def is_small_dimension(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast and avoid shuffling the fact table."""
    max_bytes = int(
        df.sparkSession.conf.get(
            BROADCAST_DIMENSION_CONF_KEY, str(BROADCAST_DIMENSION_BYTES)
        )
    )
    return _estimated_bytes(df) <= max_bytes


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's auto broadcast join threshold."""
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def prepare_for_reuse(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is small, so that multiple plan branches share one scan."""
    return df if is_small(df) else materialize(df)


def _estimated_bytes(df: DataFrame) -> int:
    # The optimizer's estimate does not trigger a job. It starts from the file sizes and assumes
    # that filters and aggregations keep every row and that joins multiply their input sizes.
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
