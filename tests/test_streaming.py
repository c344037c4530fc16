"""Test streaming queries across multiple input batches with restarts in between."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from claimlens import catalog
from claimlens.session import changed_settings
from claimlens.sources.tables import Tables
from claimlens.streaming import evidence, intake, monitors, queries, revisions, sinks
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    run_reference_query,
    values,
)

STREAMING_QUERIES = {
    name: query
    for name, query in catalog.queries().items()
    if name.startswith("stream_")
}
STREAMED_TABLES = ("fact_deductions", "fact_shipments", "deduction_revisions")


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    conf = {"spark.sql.shuffle.partitions": "3", "spark.claimlens.hotKeyRows": "5"}
    with changed_settings(spark, conf):
        yield


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def job_dir(tmp_path):
    return tmp_path / "job"


def test_new_hot_key_is_distributed_and_matches_late_rows(spark, inbox, job_dir):
    claim = {"deduction_id": "D", "shipment_id": "S", "reason_code": "OTIF-LATE"}
    claim |= {"deduction_date": date(2024, 1, 9), "deduction_amount": 1.0}
    shipment = {"shipment_id": "S", "appointment_dt": datetime(2024, 1, 1)}

    def ingest_batch(num_claims: int, num_shipments: int) -> int:
        add_parquet_file(inbox, "fact_deductions", [claim] * num_claims)
        add_parquet_file(inbox, "fact_shipments", [shipment] * num_shipments)
        job = evidence.claim_evidence(Tables(spark, inbox), str(job_dir), merge_every=2)
        return job.finish().count()

    assert ingest_batch(0, 0) == 0
    assert ingest_batch(3_000, 1) == 3_000
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in job_dir.glob("table/batch=1/*/*.parquet")
    ]
    assert len(row_counts) > 1 and max(row_counts) < 2_000
    assert ingest_batch(1, 1) == 3_001 * 2
    assert list(job_dir.glob("arrivals_by_2/batch=0/*/_SUCCESS"))


def test_late_claims_retract_alert(spark, inbox, job_dir):
    def make_claims(week, count):
        day = date(2024, 1, 3) + timedelta(weeks=week)
        claim = {"deduction_id": "D", "retailer_id": "R", "reason_code": "DAMAGE"}
        return [claim | {"deduction_date": day, "deduction_amount": 1.0}] * count

    add_parquet_file(
        inbox,
        "fact_deductions",
        make_claims(0, 1) + make_claims(11, 2) + make_claims(12, 5),
    )
    alerts = queries.stream_spike_alerts(spark, str(inbox), str(job_dir))
    assert values(alerts, "week_start", "claims", "baseline_mean") == [
        (date(2024, 3, 25), 5, 0.25)
    ]
    add_parquet_file(inbox, "fact_deductions", make_claims(6, 20))
    assert queries.stream_spike_alerts(spark, str(inbox), str(job_dir)).count() == 0


def test_compaction_preserves_claim_tombstone(spark, inbox, job_dir):
    def ingest_revision(revision_id, amount):
        row = {
            "revision_id": revision_id,
            "deduction_id": "D",
            "deduction_amount": amount,
        }
        add_parquet_file(inbox, "deduction_revisions", [row])
        revision_stream = Tables(spark, inbox).stream("deduction_revisions")
        state_df = revisions.claim_state(
            revision_stream, str(job_dir), compact_after=2
        ).finish()
        return values(state_df, "deduction_amount")

    assert ingest_revision(1, 10.0) == [10.0]
    assert ingest_revision(3, 0.0) == []
    assert ingest_revision(2, 20.0) == []
    assert ingest_revision(4, 40.0) == [40.0]


def test_deduplication_compares_all_columns(spark, inbox):
    variants = [
        {"reason_code": "A", "reason_description": None},
        {"reason_code": None, "reason_description": "A"},
        {"reason_code": "A", "reason_description": ""},
        {"reason_code": "A", "reason_description": "null"},
        {"net_loss": 0.0},
    ]
    rows = [
        {"deduction_id": "D"} | row
        for row in [*variants, *variants, {"net_loss": -0.0}]
    ]
    add_parquet_file(inbox, "fact_deductions", rows)
    assert queries.stream_distinct_claims(spark, str(inbox)).count() == len(variants)


def test_running_job_updates_table_after_each_micro_batch(spark, inbox, job_dir):
    add_parquet_file(inbox, "fact_deductions", [{"deduction_amount": 0.1}])
    claims = Tables(spark, inbox).stream("fact_deductions")
    job = monitors.quarterly_deductions(
        claims, str(job_dir), interval="100 milliseconds"
    )
    try:
        job.query.processAllAvailable()
        assert values(job.read(), "gross_deductions") == [0.1]
        add_parquet_file(inbox, "fact_deductions", [{"deduction_amount": 0.2}])
        job.query.processAllAvailable()
        assert values(job.read(), "gross_deductions") == [0.3]
    finally:
        job.query.stop()


def test_csv_files_can_be_streamed(spark, odd_dir, inbox):
    Tables(spark, odd_dir).export_csv(["fact_deductions"], str(inbox))
    totals = queries.stream_quarterly_deductions(spark, str(inbox))
    assert_same_rows(
        totals, run_reference_query(odd_dir, "stream_quarterly_deductions")
    )


def test_unbounded_state_uses_rocksdb_without_changing_session_conf(
    spark, inbox, job_dir
):
    add_parquet_file(inbox, "fact_deductions", [{"deduction_id": "D"}])
    job = intake.deduplicate_claims(
        Tables(spark, inbox).stream("fact_deductions"), str(job_dir)
    )
    assert all(
        spark.conf.get(key, None) is None for key in sinks.ROCKSDB_STATE_STORE_CONF
    )
    job.finish()
    (state_operator,) = job.query.lastProgress.stateOperators
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)


def test_aggregation_caps_state_partitions(spark, inbox, job_dir):
    add_parquet_file(inbox, "fact_deductions", [{"deduction_id": "D"}])
    claims = Tables(spark, inbox).stream("fact_deductions")
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        job = monitors.quarterly_deductions(claims, str(job_dir))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20000"
    job.finish()
    (state_operator,) = job.query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == sinks.MAX_TOTALS_PARTITIONS
