"""Test the batch pipeline from CSV sources to CSV marts, and loading the published marts."""

import csv
import shutil
from pathlib import Path

import pytest

from claimlens.marts.definitions import MARTS, SOURCE_TABLES
from claimlens.plans import publish, queries
from claimlens.sources import schemas
from claimlens.sources.csv_files import read_csv
from claimlens.sources.tables import Tables
from tests.support import add_parquet_file, assert_same_rows, read_table_rows, values


@pytest.fixture(scope="module")
def csv_dir(spark, odd_dir, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("csv")
    Tables(spark, odd_dir).export_csv(SOURCE_TABLES, str(export_dir))
    return export_dir


@pytest.fixture(scope="module")
def published(spark, csv_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("run") / "not" / "there" / "yet"
    return output_dir, publish.materialize_marts(spark, str(csv_dir), str(output_dir))


def read_output_rows(mart_dir: str) -> list[dict]:
    rows = []
    for part_path in sorted(Path(mart_dir).glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_csv_round_trip_preserves_values(spark, odd_dir, csv_dir, name):
    assert_same_rows(Tables(spark, csv_dir).read(name), read_table_rows(odd_dir, name))


def test_inferred_schema_matches_declared_schema(spark, csv_dir):
    assert (
        read_csv(spark, f"{csv_dir}/fact_deductions.csv").schema == schemas.DEDUCTIONS
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_single_csv_file_from_external_tool(spark, tmp_path, line_end):
    lines = [
        ",".join(schemas.PROMOTIONS.names),
        'P1,,"a ""b"", c",None,2024-01-31,,0.05',
    ]
    (tmp_path / "fact_promotions.csv").write_text(
        line_end.join(lines) + line_end, newline=""
    )
    promotions = Tables(spark, tmp_path).read("fact_promotions")
    assert values(
        promotions, "retailer_id", "sku_id", "promo_type", "agreed_allowance_pct"
    ) == [(None, 'a "b", c', "None", 0.05)]


@pytest.mark.parametrize("mart", MARTS[:4], ids=lambda mart: mart.model)
def test_output_is_sorted_by_quarter_then_amount(published, mart):
    rows = read_output_rows(published[1][mart.folder])
    pairs = [(row["fiscal_quarter"], row[mart.amount_column]) for row in rows]
    sort_keys = [
        (not quarter, quarter, -float(amount or "-inf")) for quarter, amount in pairs
    ]
    assert sort_keys == sorted(sort_keys)


def test_anomaly_output_is_sorted_by_flag_then_absolute_zscore(published):
    sort_keys = [
        (
            row["is_anomaly"],
            abs(float(row["amount_zscore"])),
            abs(float(row["count_zscore"])),
        )
        for row in read_output_rows(published[1]["deduction_anomalies"])
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)


def test_recursive_read_returns_only_latest_run(spark, odd_dir, published, tmp_path):
    output_dir = shutil.copytree(published[0], tmp_path / "marts")
    queries.csv_sink(spark, odd_dir, str(output_dir))
    row = {"warehouse_id": "W", "fiscal_quarter": "FY2030Q1"}
    for name in SOURCE_TABLES:
        add_parquet_file(
            tmp_path / "later", name, [row] if name.startswith("fact") else []
        )
    queries.materialize_marts(spark, str(tmp_path / "later"), str(output_dir))
    queries.csv_sink(spark, str(tmp_path / "later"), str(output_dir))
    for name in ("fact_deductions.csv", *(mart.folder for mart in MARTS)):
        output_df = spark.read.csv(
            str(output_dir / name), header=True, recursiveFileLookup=True
        )
        assert values(output_df, "fiscal_quarter") == ["FY2030Q1"]
        assert list(output_dir.glob(f"_history/{name}/*/replaced/_SUCCESS"))


def test_republishing_marts_is_idempotent(spark, tmp_path):
    def make_csv_line(**overrides) -> str:
        return ",".join(
            (dict.fromkeys(schemas.DEDUCTIONS.names, "") | overrides).values()
        )

    # The last line is intentionally malformed.
    lines = [
        ",".join(schemas.DEDUCTIONS.names),
        make_csv_line(fiscal_quarter="FY2024Q1", deduction_amount="2.0"),
        make_csv_line(deduction_amount="4.0"),
        make_csv_line(deduction_amount="n/a"),
    ]
    raw_rows = [
        {"file_name": "f", "line_no": n, "raw_line": x} for n, x in enumerate(lines, 1)
    ]
    for name in schemas.TABLES:
        add_parquet_file(tmp_path, name, raw_rows if name == "deduction_csv" else [])
    add_parquet_file(
        tmp_path,
        "fact_deductions",
        [{"fiscal_quarter": "FY2024Q1", "deduction_amount": 1.0}],
    )

    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    publish.republish_marts(spark, data_dir, data_dir, output_dir)
    changes_df = queries.republish_marts(spark, data_dir, output_dir).filter(
        "mart = 'exec_kpis'"
    )
    assert {row[1:] for row in changes_df.collect()} == {
        ("FY2024Q1", 1, 1, 1, 2, 1, 3),
        (None, 0, 1, 0, 1, 0, 4),
    }


def test_failed_write_preserves_published_mart(spark, published, tmp_path):
    output_dir = shutil.copytree(published[0], tmp_path / "marts")
    mart = MARTS[0]
    failing_df = publish.load_marts(spark, str(output_dir))[mart.folder].filter(
        "raise_error('x') = 1"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        publish.publish_mart(mart, failing_df, str(output_dir))
    assert read_output_rows(output_dir / mart.folder) == read_output_rows(
        published[1][mart.folder]
    )


def test_empty_string_remains_distinct_from_null(spark, tmp_path):
    claim = {"deduction_id": "D", "deduction_amount": 1.0}
    for name in SOURCE_TABLES[1:]:
        add_parquet_file(tmp_path, name, [])
    add_parquet_file(
        tmp_path, "fact_deductions", [claim, claim | {"reason_code": "  "}]
    )
    publish.materialize_marts(spark, str(tmp_path), str(tmp_path / "out"), staged=True)
    reasons = publish.load_marts(spark, str(tmp_path / "out"))["reason_code_analysis"]
    assert set(values(reasons, "reason_code")) == {"", None}


def test_load_marts_query_does_not_publish_to_explicit_directory(
    spark, odd_dir, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no mart folder"):
        queries.load_marts(spark, odd_dir, str(tmp_path / "absent"))


def test_invalid_value_in_unused_fact_column_fails_run(spark, csv_dir, tmp_path):
    input_dir = shutil.copytree(csv_dir, tmp_path / "in")
    # The malformed row is synthetic test data.
    row = dict.fromkeys(schemas.DEDUCTIONS.names, "") | {"deduction_pct": "n/a"}
    text = f"{','.join(row)}\n{','.join(row.values())}\n"
    (input_dir / "fact_deductions.csv" / "late.csv").write_text(text)
    with pytest.raises(Exception, match="late.csv"):
        publish.materialize_marts(
            spark, str(input_dir), str(tmp_path / "out"), staged=True
        )
    assert not (tmp_path / "out").exists()


def test_error_lists_all_missing_inputs(spark, csv_dir, tmp_path):
    for name in ("fact_deductions", "dim_retailers"):
        shutil.copytree(csv_dir / f"{name}.csv", tmp_path / f"{name}.csv")
    with pytest.raises(FileNotFoundError, match="fact_shipments, dim_warehouses"):
        publish.materialize_marts(spark, str(tmp_path), str(tmp_path / "out"))


# The malformed files are synthetic test data. No mart reads the column with the invalid value.
@pytest.mark.parametrize(
    "text",
    [
        ",".join(schemas.RETAILERS.names) + "\nRT-9,Shop,Online,n/a,low\n",
        ",".join(schemas.RETAILERS.names) + "\nRT-9,Shop\n",
        ",".join(schemas.RETAILERS.names).replace("channel", "canal") + "\n,,,,\n",
    ],
    ids=["bad value", "short line", "wrong header"],
)
def test_malformed_input_fails_before_writing_output(spark, csv_dir, tmp_path, text):
    input_dir = shutil.copytree(csv_dir, tmp_path / "in")
    (input_dir / "dim_retailers.csv" / "late.csv").write_text(text)
    with pytest.raises(Exception, match="late.csv"):
        publish.materialize_marts(spark, str(input_dir), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_load_error_lists_all_missing_or_incomplete_marts(spark, published, tmp_path):
    with pytest.raises(FileNotFoundError, match="no mart folder"):
        publish.load_marts(spark, str(tmp_path / "absent"))
    for name in ("exec_kpis", "warehouse_otif", "deduction_anomalies"):
        shutil.copytree(published[0] / name, tmp_path / name)
    incomplete_mart = "retailer_performance"
    shutil.copytree(
        published[0] / incomplete_mart,
        tmp_path / incomplete_mart,
        ignore=shutil.ignore_patterns("_SUCCESS"),
    )
    with pytest.raises(
        FileNotFoundError, match=": retailer_performance, reason_code_analysis$"
    ):
        publish.load_marts(spark, str(tmp_path))
