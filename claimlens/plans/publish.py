"""The batch job that publishes the five marts as CSV, and the loader that reads them back."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.exact import exact_sum
from claimlens.marts import totals
from claimlens.marts.definitions import MARTS, SOURCE_TABLES, Mart
from claimlens.models.staging import stage_deductions, stage_shipments
from claimlens.operators.sizing import is_small
from claimlens.operators.stacking import union_by_name
from claimlens.plans.ingest import IngestedTable
from claimlens.session import run_concurrently
from claimlens.sources import csv_files, schemas, storage
from claimlens.sources.tables import Tables
from claimlens.sources.versions import replace_folder

# Maps each fact table to the table of delivered CSV lines that are appended to it.
DELIVERY_LINE_TABLES = {
    "fact_shipments": "shipment_csv",
    "fact_deductions": "deduction_csv",
}


def materialize_marts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    staged: bool = False,
    multiline: bool = True,
) -> dict[str, str]:
    """Build and publish all marts, and return their paths keyed by folder name.

    The marts include every raw row, or use the cleaned facts if ``staged`` is set. A malformed value
    in any column of a CSV source fails the run before anything is published.
    """
    tables = _read_source_tables(Tables(spark, input_dir, multiline))
    if staged:
        tables["fact_deductions"] = stage_deductions(tables["fact_deductions"])
        tables["fact_shipments"] = stage_shipments(tables["fact_shipments"])
    return publish_marts(spark, tables, output_dir)


def republish_marts(
    spark: SparkSession, input_dir: str, delivery_dir: str, output_dir: str
) -> dict[str, str]:
    """Publish the marts from the raw facts plus the valid rows of all delivered files.

    Each file is ingested once into ``<output_dir>/_deliveries``, where invalid lines are quarantined.
    """
    tables = _read_source_tables(Tables(spark, input_dir))
    deliveries = Tables(spark, delivery_dir)
    deliveries.require(DELIVERY_LINE_TABLES.values())

    def append_deliveries(fact: str) -> tuple[str, DataFrame]:
        ingested = IngestedTable(
            spark, f"{output_dir}/_deliveries/{fact}", schemas.TABLES[fact]
        )
        ingested.load_lines(deliveries.read(DELIVERY_LINE_TABLES[fact]))
        return fact, tables[fact].union(ingested.rows())

    facts = dict(run_concurrently(spark, append_deliveries, DELIVERY_LINE_TABLES))
    return publish_marts(spark, tables | facts, output_dir)


def publish_marts(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, str]:
    """Publish all marts, scanning each of the ``SOURCE_TABLES`` exactly once."""
    sources = {
        **tables,
        "fact_deductions": totals.claim_totals_by_grain(tables["fact_deductions"]),
        "fact_shipments": totals.shipment_totals(
            tables["fact_shipments"], totals.SHIPMENT_GRAIN
        ),
    }
    materialized = dict(
        zip(sources, run_concurrently(spark, storage.materialize, sources.values()))
    )

    def build_and_publish(mart: Mart) -> tuple[str, str]:
        claims = materialized["fact_deductions"].filter(
            F.col("grain") == mart.claim_grain
        )
        inputs = [
            claims if name == "fact_deductions" else materialized[name]
            for name in mart.inputs
        ]
        mart_df = mart.function(*inputs)
        # A mart has no more rows than its input totals. A multi-partition sort would first sample
        # it for range partition boundaries, computing its last stage twice.
        if all(map(is_small, inputs)):
            mart_df = mart_df.repartition(1)
        return mart.folder, publish_mart(mart, mart_df, output_dir)

    return dict(run_concurrently(spark, build_and_publish, MARTS))


def publish_mart(mart: Mart, df: DataFrame, output_dir: str) -> str:
    """Write a mart as sorted CSV with a header, replacing any previous output."""
    writer = csv_files.csv_writer(df.orderBy(*mart.row_order()))
    return replace_folder(df.sparkSession, writer, output_dir, mart.folder)


def load_marts(
    spark: SparkSession, output_dir: str, marts: Sequence[Mart] = MARTS
) -> dict[str, DataFrame]:
    """Read the published marts with their schemas, keyed by folder name.

    Raises ``FileNotFoundError`` listing all missing marts.
    """
    if not storage.exists(spark, output_dir):
        raise FileNotFoundError(
            f"There is no mart folder at {output_dir}; publish the marts first"
        )
    paths = {mart.folder: f"{output_dir}/{mart.folder}" for mart in marts}
    missing = [
        name for name in paths if not storage.exists(spark, f"{paths[name]}/_SUCCESS")
    ]
    if missing:
        raise FileNotFoundError(
            f"Marts missing from {output_dir}: {', '.join(missing)}"
        )
    return {
        m.folder: csv_files.read_written_csv(spark, paths[m.folder], m.schema)
        for m in marts
    }


def control_totals(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each mart's row count, claim count and gross amount, for reconciling a batch run."""
    return union_by_name(
        marts[mart.folder].agg(
            F.lit(mart.folder).alias("mart"), *_control_total_aggregates(mart)
        )
        for mart in MARTS
    )


def totals_by_quarter(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, claim count and gross amount per mart and quarter."""
    return union_by_name(
        marts[mart.folder]
        .groupBy(F.lit(mart.folder).alias("mart"), "fiscal_quarter")
        .agg(*_control_total_aggregates(mart))
        for mart in MARTS
    )


def _control_total_aggregates(mart: Mart) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum(mart.count_column)).alias("claim_count"),
        F.zeroifnull(exact_sum(mart.amount_column))
        .cast("double")
        .alias("gross_amount"),
    ]


def _read_source_tables(source: Tables) -> dict[str, DataFrame]:
    return {
        name: (
            _force_full_parse(source.read(name), name)
            if file_format == "csv"
            else source.read(name)
        )
        for name, file_format in source.require(SOURCE_TABLES).items()
    }


def _force_full_parse(df: DataFrame, name: str) -> DataFrame:
    """Observe every column so that CSV column pruning cannot hide malformed values."""
    return df.observe(name, *(F.count(column) for column in df.columns))
