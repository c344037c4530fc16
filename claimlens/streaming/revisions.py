"""Streaming upserts from the revision log into the claim store."""

from pyspark.sql import DataFrame, SparkSession

from claimlens.functions import rules
from claimlens.plans.claim_store import COMPACT_AFTER, ClaimStore
from claimlens.streaming.sinks import StreamingTable, start

STORED_COLUMNS = (
    "deduction_id",
    "fiscal_quarter",
    "retailer_id",
    "deduction_amount",
    "recovered_amount",
    "is_valid",
    "is_disputed",
)


def claim_state(
    revisions: DataFrame,
    folder: str,
    interval: str | None = None,
    compact_after: int = COMPACT_AFTER,
) -> StreamingTable:
    """Maintain each revised claim's current amount and dispute outcome.

    Each micro-batch is upserted into a table, so replays are idempotent. Withdrawn claims are
    excluded from the result but kept as tombstones, so that an older revision cannot restore them.
    """
    spark = revisions.sparkSession
    store = _store(spark, folder)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.merge(batch_df)
        store.compact(compact_after)

    query = start(
        spark, revisions.writeStream.foreachBatch(upsert_batch), folder, interval
    )
    return StreamingTable(query, lambda: read_claim_state(spark, folder))


def read_claim_state(spark: SparkSession, folder: str) -> DataFrame:
    """Read the active claims from the folder of a running or stopped :func:`claim_state` job."""
    active_claims = _store(spark, folder).read().filter("deduction_amount > 0")
    return active_claims.select(
        "deduction_id",
        "revision_id",
        "revised_at",
        "retailer_id",
        "deduction_amount",
        "recovered_amount",
        rules.dispute_outcome().alias("dispute_outcome"),
    )


def _store(spark: SparkSession, folder: str) -> ClaimStore:
    return ClaimStore(spark, f"{folder}/table", STORED_COLUMNS)
