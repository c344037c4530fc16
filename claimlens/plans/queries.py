"""Batch jobs that run on a data folder. Each returns the data it wrote or a summary of it.

Without an ``output_dir``, output goes to the shared working folder and is kept for the lifetime of
the application. With one, rerunning the query resumes or updates the existing output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.audits.quality import column_profile
from claimlens.models.dataset import Dataset
from claimlens.operators.stacking import union_and_sum, union_by_name
from claimlens.plans import (
    claim_store,
    dispute_cases,
    kpi_store,
    layers,
    ledger,
    publish,
    source_load,
)
from claimlens.plans.ingest import IngestedTable
from claimlens.sources import csv_files, lines, schemas
from claimlens.sources.storage import materialize, create_session_folder
from claimlens.sources.tables import Tables
from claimlens.sources.versions import replace_folder

# Maps each table of delivered CSV lines to the schema its files must match.
DELIVERY_SCHEMAS = {
    name: schemas.TABLES[fact] for fact, name in publish.DELIVERY_LINE_TABLES.items()
}


def materialize_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    staged: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Publish the five marts as CSV and return control totals for the written files."""
    output_dir = output_dir or create_session_folder(spark, "marts")
    publish.materialize_marts(spark, data_dir, output_dir, staged, multiline)
    return publish.control_totals(publish.load_marts(spark, output_dir))


def republish_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the marts, republish with the delivered files added, and compare quarterly totals."""
    output_dir = output_dir or create_session_folder(spark, "marts")
    keys = ["mart", "fiscal_quarter"]

    def read_totals(suffix: str) -> DataFrame:
        totals = publish.totals_by_quarter(publish.load_marts(spark, output_dir))
        return totals.toDF(
            *keys, f"rows_{suffix}", f"claims_{suffix}", f"amount_{suffix}"
        )

    publish.materialize_marts(spark, data_dir, output_dir)
    before = materialize(read_totals("before"))
    publish.republish_marts(spark, data_dir, data_dir, output_dir)
    metrics = [
        f"{n}_{suffix}"
        for n in ("rows", "claims", "amount")
        for suffix in ("before", "after")
    ]
    return union_and_sum([before, read_totals("after")], keys).select(*keys, *metrics)


def load_source_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Load source files into typed tables by header name and return per-column control totals."""
    output_dir = output_dir or create_session_folder(spark, "tables")
    tables = source_load.load_source_files(
        Tables(spark, data_dir, multiline), output_dir
    )
    return source_load.control_totals(tables)


def load_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the five marts as a dashboard would, and profile every column.

    The marts in ``output_dir`` are not modified. If it is omitted, the marts are published first.
    """
    if output_dir is None:
        output_dir = create_session_folder(spark, "marts")
        publish.materialize_marts(spark, data_dir, output_dir)
    return column_profile(publish.load_marts(spark, output_dir))


def layered_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the staged facts, enriched claims and marts, and return their control totals."""
    output_dir = output_dir or create_session_folder(spark, "layers")
    return layers.control_totals(layers.layered_build(spark, data_dir, output_dir))


def csv_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "fact_deductions",
) -> DataFrame:
    """Export a source table as CSV, overwriting any previous export, and read the files back."""
    output_dir = output_dir or create_session_folder(spark, "export")
    Tables(spark, data_dir).export_csv([table], output_dir)
    return csv_files.read_written_csv(
        spark, f"{output_dir}/{table}.csv", schemas.TABLES[table]
    )


def ingest_deduction_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the delivered claim files into a typed table, quarantining invalid lines."""
    return _ingest(Tables(spark, data_dir), "deduction_csv", output_dir).rows()


def ingest_shipment_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the delivered shipment files into a typed table, quarantining invalid lines."""
    return _ingest(Tables(spark, data_dir), "shipment_csv", output_dir).rows()


def rejected_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines rejected during ingestion, with reasons, to report to the data provider."""
    tables = Tables(spark, data_dir)
    return union_by_name(
        _ingest(tables, name).rejected().select(F.lit(name).alias("source_table"), "*")
        for name in DELIVERY_SCHEMAS
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's schema, showing where malformed values widen a column to string."""
    tables = Tables(spark, data_dir)
    return union_by_name(
        lines.infer_file_schemas(tables.read(name)).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name in DELIVERY_SCHEMAS
    )


def upsert_deductions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the revision log into a stored copy of the claims."""
    dataset = Dataset(spark, data_dir)
    output_dir = output_dir or create_session_folder(spark, "claims")
    store = claim_store.upsert_deductions(
        dataset.raw_claims, dataset.revisions, output_dir
    )
    return store.read().drop("revised_at")


def refresh_executive_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored KPI mart for the quarters affected by the revision log."""
    dataset = Dataset(spark, data_dir)
    output_dir = output_dir or create_session_folder(spark, "kpis")
    return kpi_store.refresh_executive_kpis(
        dataset.raw_claims, dataset.raw_shipments, dataset.revisions, output_dir
    ).read()


def claim_balance_rollforward(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the claims and revisions as a ledger, and roll each retailer's balance forward."""
    dataset = Dataset(spark, data_dir)
    writer = ledger.claim_ledger(dataset.raw_claims, dataset.revisions).write.format(
        "parquet"
    )
    path = replace_folder(
        spark, writer, output_dir or create_session_folder(spark, "close"), "ledger"
    )
    return ledger.balance_rollforward(spark.read.parquet(path))


def export_dispute_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    part_entries: int = dispute_cases.MAX_ENTRIES_PER_PART,
    list_ids: bool = True,
) -> DataFrame:
    """Export open claims as one JSON case per retailer and shipment, and summarize the output.

    Set ``list_ids=False`` if a case may have too many claim ids to collect into a single value.
    """
    dataset = Dataset(spark, data_dir)
    output_dir = output_dir or create_session_folder(spark, "disputes")
    dispute_cases.export_cases(
        dataset.claims, dataset.shipments, output_dir, part_entries
    )
    report = dispute_cases.case_report(dispute_cases.read_cases(spark, output_dir))
    return report if list_ids else report.drop("deduction_ids")


def _ingest(tables: Tables, name: str, output_dir: str | None = None) -> IngestedTable:
    output_dir = output_dir or create_session_folder(tables.spark, "ingest")
    table = IngestedTable(tables.spark, output_dir, DELIVERY_SCHEMAS[name])
    table.load_lines(tables.read(name))
    return table
