"""Incremental join of the OTIF claim stream with the shipment stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.models.staging import stage_deductions, stage_shipments
from claimlens.operators.joins import join_facts
from claimlens.operators.lookups import prefilter_by_keys
from claimlens.operators.stacking import union_by_name
from claimlens.sources.schemas import empty_table
from claimlens.sources.tables import Tables
from claimlens.streaming.logs import COMPACTION_INTERVAL, BatchLog, CompactedLog
from claimlens.streaming.sinks import StreamingTable, start

# A claim matches a delivery if it is dated at most this many days after the appointment.
CLAIM_WINDOW_DAYS = 45

JOIN_KEY = "shipment_id"
CLAIM_COLUMNS = (
    JOIN_KEY,
    "deduction_id",
    "deduction_date",
    "reason_code",
    "deduction_amount",
    "is_valid",
)
DELIVERY_COLUMNS = (
    JOIN_KEY,
    "appointment_day",
    "on_time",
    "minutes_late",
    "dock_delay_hours",
)


def claim_evidence(
    tables: Tables,
    folder: str,
    interval: str | None = None,
    merge_every: int = COMPACTION_INTERVAL,
) -> StreamingTable:
    """Append each OTIF claim with its delivery record, and whether the retailer's dock caused it.

    Either side can arrive first or arbitrarily late, so the required columns of both are retained.
    They are stored in a table rather than the state store, which would permanently pin each key to
    one partition. Each micro-batch joins its new rows to that table and redistributes the keys that
    are skewed at that point. The table's small files are compacted every ``merge_every`` batches.
    """
    claims = _prepare_otif_claims(tables.stream("fact_deductions"))
    input_stream = union_by_name(
        [claims, _prepare_deliveries(tables.stream("fact_shipments"))]
    )
    empty_df = empty_table(tables.spark, input_stream.schema)
    output_schema = _build_evidence(
        _select_side(empty_df, "claim").join(
            _select_side(empty_df, "delivery"), JOIN_KEY
        )
    ).schema
    batch_log = BatchLog(tables.spark, f"{folder}/arrivals", input_stream.schema)
    input_log = CompactedLog(batch_log, JOIN_KEY, "side", merge_every=merge_every)
    output_log = BatchLog(tables.spark, f"{folder}/table", output_schema)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = input_log.add(batch_id, batch_df)
        history_df = input_log.before(batch_id)
        output_log.save(
            batch_id,
            lambda: _build_evidence(_join_new_pairs(new_df, history_df)).write.format(
                "parquet"
            ),
        )

    query = start(
        tables.spark,
        input_stream.writeStream.foreachBatch(join_batch),
        folder,
        interval,
    )
    return StreamingTable(query, output_log.read)


def _join_new_pairs(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Join claims to deliveries, returning each pair with at least one new side exactly once."""
    history_df = prefilter_by_keys(history_df, new_df, JOIN_KEY)
    join_inputs = [(new_df, union_by_name([new_df, history_df])), (history_df, new_df)]
    return union_by_name(
        join_facts(
            _select_side(claims, "claim"),
            _select_side(deliveries, "delivery"),
            [JOIN_KEY],
            "inner",
        )
        for claims, deliveries in join_inputs
    )


def _select_side(df: DataFrame, side: str) -> DataFrame:
    return df.filter(F.col("side") == side).select(
        *(CLAIM_COLUMNS if side == "claim" else DELIVERY_COLUMNS)
    )


def _build_evidence(joined_df: DataFrame) -> DataFrame:
    return joined_df.select(
        "deduction_id",
        "shipment_id",
        "reason_code",
        "deduction_amount",
        F.datediff("deduction_date", "appointment_day").alias("days_after"),
        "on_time",
        "minutes_late",
        "dock_delay_hours",
        rules.retailer_caused().alias("retailer_caused"),
    ).filter(F.col("days_after").between(0, CLAIM_WINDOW_DAYS))


def _prepare_otif_claims(raw_claims: DataFrame) -> DataFrame:
    return (
        stage_deductions(raw_claims)
        .filter(rules.has_reason(rules.OTIF_REASONS))
        .dropna(subset=[JOIN_KEY, "deduction_date"])
        .select(*CLAIM_COLUMNS, F.lit("claim").alias("side"))
    )


def _prepare_deliveries(raw_shipments: DataFrame) -> DataFrame:
    return (
        stage_shipments(raw_shipments)
        .dropna(subset="appointment_dt")
        .withColumn("appointment_day", F.expr("date(appointment_dt)"))
        .select(*DELIVERY_COLUMNS, F.lit("delivery").alias("side"))
    )
