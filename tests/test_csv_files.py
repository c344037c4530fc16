"""Tests for consistent CSV parsing across file sizes, with columns resolved by name."""

import csv
import gzip

import pytest
from pyspark.sql import functions as F

from claimlens.session import changed_settings
from claimlens.sources import schemas
from claimlens.sources.csv_files import csv_writer, read_csv
from claimlens.sources.tables import Tables
from tests.support import assert_same_rows, read_table_rows, values

HEADER = ",".join(schemas.WAREHOUSES.names)
SMALL_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "20000"}


def write_claims(path, rows, line_end="\n"):
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, schemas.DEDUCTIONS.names, lineterminator=line_end)
        writer.writeheader()
        writer.writerows(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_round_trip_preserves_values(spark, odd_dir, tmp_path, line_end):
    rows = read_table_rows(odd_dir, "fact_deductions")
    for row in rows[::4]:
        row["reason_description"] = 'first\n\n"quoted",\r\nlast'
    rows[0]["reason_code"] = "also\nbroken"
    rows[1]["reason_description"] = "longer than a block\n" * 200_000
    write_claims(tmp_path / "fact_deductions.csv", rows, line_end)
    # Inside a value, the file's line terminator is normalized to LF on read.
    for row in rows:
        row |= {
            name: v.replace(line_end, "\n")
            for name, v in row.items()
            if isinstance(v, str)
        }
    with changed_settings(spark, SMALL_PARTITIONS_CONF):
        claims = Tables(spark, tmp_path).read("fact_deductions")
        assert claims.schema == schemas.DEDUCTIONS
        assert_same_rows(claims, rows)


def test_file_is_split_when_multiline_is_disabled(spark, odd_dir, tmp_path):
    rows = read_table_rows(odd_dir, "fact_deductions")
    rows = [
        row for row in rows if not set("\r\n") & set("".join(map(str, row.values())))
    ]
    write_claims(tmp_path / "fact_deductions.csv", rows)
    with changed_settings(spark, SMALL_PARTITIONS_CONF):
        claims = Tables(spark, tmp_path, multiline=False).read("fact_deductions")
        assert claims.rdd.getNumPartitions() > 5
        assert_same_rows(claims, rows)


@pytest.mark.parametrize("multiline", [True, False])
def test_reads_directory_with_mixed_csv_formats(spark, tmp_path, multiline):
    files = {
        "inches.csv": f'{HEADER}\nA,5" bay,North,\n',
        "old [mac] 100%.csv": f"{HEADER}\rB,b,North,\r",
        "upper.csv": f"{HEADER.upper()}\nC,c,North,\n",
        "blank.csv": f"\n{HEADER}\nD,d,North,\n",
        "reversed.csv": ",".join(reversed(schemas.WAREHOUSES.names)) + "\n,North,e,E\n",
        "extra.csv": f'note,{HEADER},note\nx,F,f,North,"",y\n',
        "marked.csv": f"\ufeff{HEADER}\nG,g,North,\n",
        "empty.csv": "",
    }
    table_dir = tmp_path / "dim_warehouses.csv"
    table_dir.mkdir()
    for name, text in files.items():
        (table_dir / name).write_text(text, newline="", encoding="utf-8")
    (table_dir / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\nH,h,North,\n".encode())
    )
    warehouses = Tables(spark, tmp_path, multiline).read("dim_warehouses")
    names = {key: key.lower() for key in "ABCDEFGH"} | {"A": '5" bay'}
    expected = [(key, name, "North", None) for key, name in names.items()]
    assert sorted(values(warehouses, *schemas.WAREHOUSES.names)) == expected


# The malformed files are synthetic test data.
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (f'{HEADER}\nA,,,\nB,"open,,\nC,,,\n', "MALFORMED_RECORD"),
        (f"{HEADER}\nA,too short\n", "MALFORMED_RECORD"),
        (
            "warehouse_id,b,region,d\nA,,,\n",
            "warehouses.csv .*: warehouse_name, capacity_tier",
        ),
        (f"{HEADER},Region\nA,,,,\n", "repeats: region"),
    ],
    ids=["unclosed", "short", "missing column", "repeated column"],
)
def test_malformed_csv_raises(spark, tmp_path, text, complaint):
    (tmp_path / "dim_warehouses.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        Tables(spark, tmp_path).read("dim_warehouses").collect()


def test_single_partition_output_is_read_in_parallel(spark, tmp_path):
    source_df = spark.range(600_000, numPartitions=1).withColumn(
        "note", F.lit("two\nlines")
    )
    csv_writer(source_df).save(f"{tmp_path}/notes")
    with changed_settings(spark, SMALL_PARTITIONS_CONF):
        reloaded_df = read_csv(spark, f"{tmp_path}/notes")
        partition_sizes = values(
            reloaded_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sorted(partition_sizes) == [100_000, 250_000, 250_000]
    assert source_df.exceptAll(reloaded_df).isEmpty()
