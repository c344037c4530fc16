"""Streaming job entry points. Each reads a data folder and returns its output table once it stops.

A job stops after processing all available files, unless a trigger ``interval`` keeps it running.
When restarted with the same ``output_dir``, it reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from claimlens.sources.storage import create_session_folder
from claimlens.sources.tables import Tables
from claimlens.streaming import evidence, intake, monitors, revisions


def stream_dispute_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append incoming invalid, undisputed claims to the dispute inbox."""
    tables = Tables(spark, data_dir)
    claims = tables.stream("fact_deductions")
    retailers = tables.read("dim_retailers")
    return intake.dispute_intake(
        claims, retailers, _resolve_output_dir(spark, output_dir), interval
    ).finish()


def stream_distinct_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate incoming claims."""
    claims = Tables(spark, data_dir).stream("fact_deductions")
    return intake.deduplicate_claims(
        claims, _resolve_output_dir(spark, output_dir), interval
    ).finish()


def stream_claim_evidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join incoming OTIF claims with incoming shipments."""
    tables = Tables(spark, data_dir)
    return evidence.claim_evidence(
        tables, _resolve_output_dir(spark, output_dir), interval
    ).finish()


def stream_quarterly_deductions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain quarterly claim totals."""
    claims = Tables(spark, data_dir).stream("fact_deductions")
    return monitors.quarterly_deductions(
        claims, _resolve_output_dir(spark, output_dir), interval
    ).finish()


def stream_warehouse_otif(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain weekly delivery performance metrics for each warehouse."""
    shipments = Tables(spark, data_dir).stream("fact_shipments")
    return monitors.warehouse_otif(
        shipments, _resolve_output_dir(spark, output_dir), interval
    ).finish()


def stream_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain alerts for spikes in weekly claim counts."""
    claims = Tables(spark, data_dir).stream("fact_deductions")
    return monitors.spike_alerts(
        claims, _resolve_output_dir(spark, output_dir), interval
    ).finish()


def stream_claim_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each revised claim's amount and dispute outcome from the revision log."""
    revision_log = Tables(spark, data_dir).stream("deduction_revisions")
    return revisions.claim_state(
        revision_log, _resolve_output_dir(spark, output_dir), interval
    ).finish()


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or create_session_folder(spark, "stream")
