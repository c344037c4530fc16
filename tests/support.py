"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimlens import catalog
from claimlens.sources import schemas

# Force small test inputs through the code paths for very large and skewed tables.
LARGE_INPUT_CONF = {
    "spark.claimlens.smallInputBytes": "0",
    "spark.claimlens.hotKeyRows": "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from dictionaries, filling missing columns with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def add_parquet_file(data_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet file to a source table in ``data_dir``."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(
        make_arrow_table(schemas.TABLES[name], rows), table_dir / f".{filename}"
    )
    (table_dir / f".{filename}").rename(table_dir / filename)


def read_table_rows(data_dir: Path | str, name: str) -> list[dict]:
    """Read all rows of a source table as dictionaries."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect all rows of a DataFrame as dictionaries."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in row order, as scalars for one column or tuples otherwise."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its tasks read from files."""
    context = spark.sparkContext._jsc.sc()

    def get_input_rows_by_stage() -> dict[int, int]:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .toVector()
        )
        return {
            s.stageId(): s.inputRecords()
            for s in map(stages.apply, range(stages.size()))
        }

    baseline = get_input_rows_by_stage()
    action()
    return sum(
        count
        for stage, count in get_input_rows_by_stage().items()
        if stage not in baseline
    )


def run_duckdb_sql(data_dir: Path | str, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in schemas.TABLES:
                file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
                connection.read_parquet(file_glob).create_view(path.stem)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_reference_query(data_dir: Path | str, name: str) -> list[dict]:
    """Run the named SQL query from the catalog in DuckDB and return the rows."""
    return run_duckdb_sql(data_dir, catalog.read_sql(catalog.sql_files()[name]))


def assert_same_rows(
    actual: DataFrame | Sequence[Mapping], expected: Sequence[Mapping]
) -> None:
    """Assert that rows match in any order, comparing doubles within floating-point tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    assert set(actual[0]) == set(expected[0]), set(actual[0]) ^ set(expected[0])
    float_cols = {
        col for row in actual for col, value in row.items() if isinstance(value, float)
    }
    cols = sorted(actual[0], key=lambda col: col in float_cols)

    def sort_key(row: Mapping) -> list:
        normalized = [_normalize_for_sort(row[col]) for col in cols]
        return [(value is None, value) for value in normalized]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatched = [
            col for col in cols if not _values_match(actual_row[col], expected_row[col])
        ]
        assert not mismatched, f"{mismatched} differ in\n{actual_row}\n{expected_row}"


def _normalize_for_sort(value):
    return round(float(value), 7) if isinstance(value, float | Decimal) else value


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | Decimal):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)
