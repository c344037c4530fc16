"""Resumable build of the three layers: staged facts, enriched claims, and marts."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.exact import money_sum
from claimlens.marts.definitions import MARTS, SOURCE_TABLES
from claimlens.models.dataset import Dataset
from claimlens.models.enrichment import deductions_enriched
from claimlens.operators.stacking import union_by_name
from claimlens.session import run_concurrently
from claimlens.sources import storage
from claimlens.sources.versions import VersionedFolder


class Model(NamedTuple):
    """A table to materialize: its layer, name, control total column, and build function."""

    layer: str
    name: str
    amount_column: str
    build: Callable[[], DataFrame]


class StoredModel(NamedTuple):
    """A model and its rows as read back from the output folder."""

    model: Model
    rows: DataFrame


def layered_build(
    spark: SparkSession, input_dir: str, output_dir: str
) -> list[StoredModel]:
    """Materialize all eight models as Parquet under ``<output_dir>/<layer>/<model>``.

    Downstream layers read the materialized staging tables. Models already built from the same input
    files are skipped, so an interrupted run resumes where it stopped. If any input file has
    changed, all models are rebuilt.
    """
    dataset = Dataset(spark, input_dir)
    input_marker = "_INPUT-" + dataset.fingerprint(
        [*SOURCE_TABLES, "dim_products", "dim_carriers"]
    )

    def materialize_model(model: Model) -> StoredModel:
        folder = VersionedFolder(spark, f"{output_dir}/{model.layer}/{model.name}")
        latest_path = folder.latest()
        if latest_path is None or not storage.exists(
            spark, f"{latest_path}/{input_marker}"
        ):
            storage.touch(spark, f"{folder.write(model.build())}/{input_marker}")
        return StoredModel(model, folder.read())

    staging_models = [
        Model(
            "staging", "stage_deductions", "deduction_amount", lambda: dataset.claims
        ),
        Model(
            "staging", "stage_shipments", "invoice_amount", lambda: dataset.shipments
        ),
    ]
    claims, shipments = run_concurrently(spark, materialize_model, staging_models)

    enrich = partial(
        deductions_enriched, claims.rows, shipments.rows, dataset.dimensions
    )
    facts = {"fact_deductions": claims.rows, "fact_shipments": shipments.rows}
    downstream_models = [
        Model("intermediate", "deductions_enriched", "deduction_amount", enrich),
        *(
            Model("mart", m.model, m.amount_column, partial(m.build, dataset, **facts))
            for m in MARTS
        ),
    ]
    return [
        claims,
        shipments,
        *run_concurrently(spark, materialize_model, downstream_models),
    ]


def control_totals(stored_models: Sequence[StoredModel]) -> DataFrame:
    """Return each stored model's row count and total amount, for reconciling a layered build."""
    return union_by_name(
        df.agg(
            F.lit(model.layer).alias("layer"),
            F.lit(model.name).alias("model"),
            F.count("*").alias("row_count"),
            money_sum(model.amount_column).alias("amount"),
        )
        for model, df in stored_models
    )
