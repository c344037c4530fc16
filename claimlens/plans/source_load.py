"""Convert a folder of source CSV files into a data folder of typed Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.exact import count_where, exact_sum
from claimlens.operators.stacking import union_by_name
from claimlens.session import run_concurrently
from claimlens.sources.tables import Tables
from claimlens.sources.versions import replace_folder

LOADED_TABLES = (
    "fact_deductions",
    "fact_shipments",
    "dim_retailers",
    "dim_warehouses",
    "dim_products",
    "dim_carriers",
)

# SQL expression summed for a column's control total, by data type. Numbers are summed directly.
_CHECKSUM_EXPRESSIONS = {
    "string": "length({})",
    "boolean": "int({})",
    "date": "unix_date({})",
    "timestamp_ntz": "unix_date(date({}))",
}


def load_source_files(
    source: Tables, output_dir: str, names: Sequence[str] = LOADED_TABLES
) -> Tables:
    """Write each table as Parquet with its declared schema, overwriting any previous load."""
    source.require(names)
    tables = {name: source.read(name) for name in names}

    def write_table(name: str) -> None:
        writer = tables[name].write.format("parquet")
        replace_folder(source.spark, writer, output_dir, f"{name}.parquet")

    run_concurrently(source.spark, write_table, names)
    return Tables(source.spark, output_dir)


def control_totals(tables: Tables, names: Sequence[str] = LOADED_TABLES) -> DataFrame:
    """Return each column's row count, empty count and checksum, to reconcile against the source."""
    return union_by_name(_column_totals(name, tables.read(name)) for name in names)


def _column_totals(table_name: str, df: DataFrame) -> DataFrame:
    def build_column_stats(column: str, dtype: str) -> Column:
        is_empty = (
            f"ifnull({column}, '') = ''" if dtype == "string" else f"isnull({column})"
        )
        template = _CHECKSUM_EXPRESSIONS.get(dtype)
        total = (
            F.sum(F.expr(template.format(column))) if template else exact_sum(column)
        )
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            count_where(is_empty).alias("empty_count"),
            F.zeroifnull(total).cast("double").alias("control_total"),
        )

    column_stats = F.array(
        *(build_column_stats(column, dtype) for column, dtype in df.dtypes)
    )
    return df.agg(column_stats.alias("columns")).select(F.inline("columns"))
