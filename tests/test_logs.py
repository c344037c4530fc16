"""Tests for batch log compaction, replay and recovery from interruption."""

import pytest
from pyspark.sql.types import StructType

from claimlens.streaming.logs import BatchLog, CompactedLog
from tests.support import values


@pytest.fixture
def log(spark, tmp_path):
    schema = StructType().add("id", "long").add("side", "string")
    return CompactedLog(
        BatchLog(spark, str(tmp_path / "log"), schema), "id", "side", merge_every=2
    )


def add(spark, log, batch_id):
    return log.add(
        batch_id,
        spark.range(batch_id, batch_id + 1, 1, 1).selectExpr("id", "'a' AS side"),
    )


def test_prior_batches_are_read_exactly_once_using_compacted_dirs(spark, log):
    for batch_id in range(7):
        assert values(add(spark, log, batch_id), "id") == [batch_id]
        assert sorted(values(log.before(batch_id), "id")) == list(range(batch_id))
    scanned_dirs = {
        tuple(path.split("/")[-5:-3]) for path in log.before(7).inputFiles()
    }
    assert scanned_dirs == {
        ("log_by_4", "batch=0"),
        ("log_by_2", "batch=2"),
        ("log", "batch=6"),
    }


def test_batch_replay_and_interrupted_compaction_leave_rows_unchanged(
    spark, log, tmp_path
):
    for batch_id in (0, 1, 1):
        add(spark, log, batch_id)
    # Simulate the partial output of an interrupted compaction.
    partial_dir = tmp_path / "log_by_2/batch=0/version=00000001/side=a"
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-0.parquet").write_text("cut off")
    assert sorted(values(log.before(2), "id")) == [0, 1]


def test_missing_batch_raises(spark, log):
    add(spark, log, 1)
    with pytest.raises(FileNotFoundError, match="lacks batch 0"):
        log.before(2)
