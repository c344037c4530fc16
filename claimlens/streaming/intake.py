"""Row-level filtering and deduplication of incoming claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.models.staging import stage_deductions
from claimlens.operators.joins import lookup_dimension
from claimlens.sources.schemas import DOUBLE
from claimlens.streaming.sinks import StreamingTable, start_append_sink


def dispute_intake(
    raw_claims: DataFrame,
    retailers: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingTable:
    """Append each incoming invalid, undisputed claim to the dispute team's inbox."""
    pending_claims = stage_deductions(raw_claims).where(rules.awaits_dispute())
    inbox = lookup_dimension(
        pending_claims, retailers, "retailer_id", "retailer_name"
    ).select(
        "deduction_id",
        "shipment_id",
        "retailer_id",
        "retailer_name",
        "deduction_date",
        "reason_code",
        "deduction_amount",
        rules.priority_by_amount().alias("dispute_priority"),
    )
    return start_append_sink(inbox, folder, interval)


def deduplicate_claims(
    raw_claims: DataFrame, folder: str, interval: str | None = None
) -> StreamingTable:
    """Emit each version of a claim once, no matter how late its duplicates arrive.

    Rows are duplicates only if all columns are equal. The state store holds a 32-byte SHA-256
    digest per version instead of the full row, whose text can be thousands of characters long.
    """
    # Adding zero normalizes -0.0 to 0.0 so that equal values have the same hash.
    normalized_exprs = [
        f"{field.name} + 0d AS {field.name}" if field.dataType == DOUBLE else field.name
        for field in raw_claims.schema
    ]
    digest = F.expr(f"unhex(sha2(to_json(struct({', '.join(normalized_exprs)})), 256))")
    hashed_df = raw_claims.where("isnotnull(deduction_id)").withColumn("digest", digest)
    deduplicated_df = (
        _deduplicate_within_batches(hashed_df).dropDuplicates(["digest"]).drop("digest")
    )
    return start_append_sink(deduplicated_df, folder, interval, growing_state=True)


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch.

    Streaming deduplication has no map-side partial aggregation, so every duplicate of a hot row
    would otherwise be shuffled to the single task that owns its digest.
    """

    def drop_duplicate_digests(batches):
        for batch in batches:
            yield batch.filter(~batch["digest"].to_pandas().duplicated().to_numpy())

    return df.mapInArrow(drop_duplicate_digests, df.schema)
