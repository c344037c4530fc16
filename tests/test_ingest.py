"""Tests for file ingestion and profiling, using Python's CSV parser as the reference."""

import csv
import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from claimlens.plans import queries
from claimlens.plans.ingest import IngestedTable
from claimlens.session import changed_settings
from claimlens.sources import lines, schemas
from tests.support import assert_same_rows, make_df, read_table_rows, values

SCHEMA = schemas.build_schema(
    note=schemas.STRING,
    cases=schemas.INT,
    amount=schemas.DOUBLE,
    flag=schemas.BOOLEAN,
    day=schemas.DATE,
    at=schemas.TIMESTAMP_NTZ,
)
HEADER = ",".join(SCHEMA.names)

# Type name -> (format regex, Python parser).
TYPE_PARSERS = {
    "boolean": ("(?i)true|false", lambda text: text.lower() == "true"),
    "bigint": (r"-?\d+", int),
    "double": (r"-?\d+(\.\d+)?", float),
    "date": (r"\d{4}-\d\d-\d\d", date.fromisoformat),
    "timestamp": (r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", datetime.fromisoformat),
    "string": ("(?s).*", str),
}
TYPE_ALIASES = {"int": "bigint", "timestamp_ntz": "timestamp"}


def parse(text: str, type_name: str):
    pattern, parser = TYPE_PARSERS[TYPE_ALIASES.get(type_name, type_name)]
    if text and not re.fullmatch(pattern, text):
        raise ValueError(text)
    return parser(text) if text else None


def fits(text: str, type_name: str) -> bool:
    try:
        parse(text, type_name)
    except ValueError:
        return False
    return True


def read_table_files(data_dir: str, table: str) -> dict[str, list[list[str]]]:
    files = defaultdict(list)
    for row in sorted(read_table_rows(data_dir, table), key=lambda row: row["line_no"]):
        files[row["file_name"]].append(next(csv.reader([row["raw_line"]])))
    return files


def make_file_lines_df(spark, **files):
    rows = [
        {"file_name": name, "line_no": line_no, "raw_line": text}
        for name, raw_lines in files.items()
        for line_no, text in enumerate(raw_lines, 1)
    ]
    return make_df(spark, schemas.FILE_LINES, rows)


@pytest.fixture
def table(spark, tmp_path):
    return IngestedTable(spark, str(tmp_path / "table"), SCHEMA)


@pytest.mark.parametrize(
    ("query", "source", "schema"),
    [
        (queries.ingest_deduction_files, "deduction_csv", schemas.DEDUCTIONS),
        (queries.ingest_shipment_files, "shipment_csv", schemas.SHIPMENTS),
    ],
    ids=["claims", "shipments"],
)
def test_valid_lines_match_reference_parser(spark, larger_dir, query, source, schema):
    types = [field.dataType.simpleString() for field in schema]
    records = [
        record
        for file in read_table_files(larger_dir, source).values()
        for record in file[1:]
    ]
    expected = [
        dict(zip(schema.names, map(parse, record, types)))
        for record in records
        if len(record) == len(types) and all(map(fits, record, types))
    ]
    assert len(expected) < len(records)
    assert_same_rows(query(spark, larger_dir), expected)


def test_rejected_lines_match_reference_parser(spark, larger_dir):
    expected = []
    for source, schema in queries.DELIVERY_SCHEMAS.items():
        types = [field.dataType.simpleString() for field in schema]
        for name, (_, *records) in read_table_files(larger_dir, source).items():
            for line_no, record in enumerate(records, 2):
                if record and not (
                    len(record) == len(types) and all(map(fits, record, types))
                ):
                    expected.append((source, name, line_no))
    rejected = queries.rejected_file_lines(spark, larger_dir)
    assert sorted(values(rejected, "source_table", "file_name", "line_no")) == sorted(
        expected
    )


def test_inferred_types_match_reference_parser(spark, larger_dir):
    expected = []
    for source in ("shipment_csv", "deduction_csv"):
        for name, (header, *records) in read_table_files(larger_dir, source).items():
            complete_records = [
                record for record in records if len(record) == len(header)
            ]
            for index, column in enumerate(header):
                non_empty = [
                    record[index] for record in complete_records if record[index]
                ]
                candidate_types = (
                    t
                    for t in TYPE_PARSERS
                    if non_empty and all(fits(v, t) for v in non_empty)
                )
                expected.append(
                    {
                        "source_table": source,
                        "file_name": name,
                        "column_no": index + 1,
                        "column_name": column,
                        "inferred_type": next(candidate_types, "string"),
                        "value_count": len(non_empty),
                        "null_count": len(complete_records) - len(non_empty),
                    }
                )
    assert_same_rows(queries.infer_file_schemas(spark, larger_dir), expected)


def test_inference_widens_only_compatible_types(spark):
    lines_df = make_file_lines_df(
        spark,
        mixed=[
            "a,b,c,d,e",
            "1,2024-01-01,1,,TRUE",
            '2.5,2024-01-01 10:00:00,true,"",false',
            "x",
        ],
        bare=['"only, header"'],
    )
    inferred_df = lines.infer_file_schemas(lines_df).orderBy("column_name")
    assert values(
        inferred_df, "column_name", "inferred_type", "value_count", "null_count"
    ) == [
        ("a", "double", 2, 0),
        ("b", "timestamp", 2, 0),
        ("c", "string", 2, 0),
        ("d", "string", 0, 2),
        ("e", "boolean", 2, 0),
        ("only, header", "string", 0, 0),
    ]


def test_strings_are_loaded_verbatim(spark, table):
    notes = [
        " padded ",
        'say "hi", twice',
        "back\\",
        '"',
        '5" nail',
        "破損",
        'x"",' * 4_000,
    ]
    quoted = ['"' + note.replace('"', '""') + '",,,,,' for note in notes]
    table.load_lines(
        make_file_lines_df(spark, f=[HEADER, *quoted, '5" nail,,,,,', '"",,,,,'])
    )
    assert Counter(values(table.rows(), "note")) == Counter([*notes, '5" nail', None])


def test_invalid_lines_are_quarantined_with_raw_text(spark, table):
    # The malformed lines are synthetic test data.
    invalid_lines = {
        "a,1": "2 fields",
        "a,,,,,,": "7 fields",
        " ": "1 fields",
        '"open,,,,,': "broken quoting",
        '"a"b,,,,,': "broken quoting",
        "a,1.5,,,,": "unreadable cases",
        "a,99999999999,,,,": "unreadable cases",
        "a,, 5,maybe,,": "unreadable amount,flag",
        "a,,NaN,,,": "unreadable amount",
        "a,,1e5,,,": "unreadable amount",
        "a,,,,2023-02-29,": "unreadable day",
        "a,,,,,2024-01-01 24:00:00": "unreadable at",
        "a,,,,,2024-01-01T10:00:00": "unreadable at",
    }
    valid_line = 'a,"-3",38.0,tRuE,2024-02-29,2024-03-10 02:30:00'
    table.load_lines(
        make_file_lines_df(spark, f=[HEADER, "", valid_line, *invalid_lines])
    )
    assert dict(values(table.rejected(), "raw_line", "problem")) == invalid_lines
    assert values(table.rows(), *SCHEMA.names) == [
        ("a", -3, 38.0, True, date(2024, 2, 29), datetime(2024, 3, 10, 2, 30))
    ]
    assert values(table.receipt(), "header", "empty", "good", "bad") == [
        (1, 1, 1, len(invalid_lines))
    ]


def test_header_mismatch_aborts_load(spark, table):
    lines_df = make_file_lines_df(
        spark, fine=[HEADER, "a,,,,,"], swapped=[HEADER[::-1], "b,,,,,"]
    )
    with pytest.raises(ValueError, match="in: swapped$"):
        table.load_lines(lines_df)
    assert table.rows().count() == 0


def test_rerun_ingests_only_new_files(spark, table, either_size):
    first = [HEADER, *["same,,,,,"] * 30, "bad"]
    table.load_lines(make_file_lines_df(spark, first=first))
    for _ in range(2):
        table.load_lines(
            make_file_lines_df(spark, first=first, second=[HEADER, "new,,,,,"])
        )
    assert sorted(values(table.rows(), "note")) == ["new"] + ["same"] * 30
    assert table.rejected().count() == 1


def test_landing_directory_is_ingested_incrementally(spark, table, tmp_path):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    (landing_dir / "week [1].csv").write_text(
        f"\N{BOM}{HEADER}\r\none,,,,,\r\n", encoding="utf-8"
    )
    (landing_dir / "notes.txt").write_text("not a delivery")
    table.load_folder(str(landing_dir))
    (landing_dir / "week 2.csv").write_text(f"{HEADER}\n\nbad\ntwo,,,,,")
    table.load_folder(str(landing_dir))
    table.load_folder(str(landing_dir))
    assert sorted(values(table.rows(), "note")) == ["one", "two"]
    assert values(table.rejected(), "line_no", "raw_line") == [(3, "bad")]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, either_size):
    for name, count in (("large.csv", 3_000), ("small.csv", 2)):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, count + 1))
        )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        result = values(lines.read_lines(spark, str(tmp_path)), "line_no", "raw_line")
    assert len(result) == 3_002
    assert all(str(line_no) == text for line_no, text in result)
