"""CSV I/O with headers, preserving whitespace, commas, quotes, backslashes and line breaks."""

import csv
from collections import defaultdict
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from claimlens.functions.text import format_doubles
from claimlens.operators.stacking import union_by_name
from claimlens.session import run_concurrently
from claimlens.sources import schemas, storage

DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A date-only value parses as midnight. Without an explicit format, Spark would treat a month label
# such as 2025-05 as a timestamp.
TIME_FORMAT = "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]"

READ_OPTIONS = {
    **DIALECT,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": TIME_FORMAT,
    "timestampNTZFormat": TIME_FORMAT,
    "mode": "FAILFAST",
}

# A multiline CSV file is not splittable and is read by one task, so cap the rows per output file.
ROWS_PER_FILE = 250_000

# Spark reads an unquoted empty field as this sentinel and converts it to null, so a quoted ""
# remains an empty string.
_NULL_SENTINEL = "\uffff\0null\0\uffff"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file or all under a folder, failing on a missing column or a malformed value.

    Each file's own header binds its columns to the schema: by name, in any order and case, and
    without the extra ones. Without a schema the files must share a header, and the types are
    inferred at the price of one more pass.

    A file whose values may hold line breaks is read by one task, and its own kind of line end is
    read as a line feed in them. Declare ``multiline=False`` if none do, and files are split between
    tasks. An empty field is null. So is a quoted one, as some tools quote every field.
    """
    options = {**READ_OPTIONS, "multiLine": multiline, "recursiveFileLookup": True}
    if schema is None:
        return spark.read.options(**options).csv(
            path, inferSchema=True, enforceSchema=False
        )

    files_by_header = _group_files_by_header(spark, path)
    dfs = [
        spark.read.options(**options)
        .schema(_align_schema_to_header(schema, header, files[0]))
        .csv(
            path
            if len(files_by_header) == 1
            else [storage.escape_glob(file) for file in files]
        )
        for header, files in files_by_header.items()
    ]
    conformed = [schemas.conform_to_schema(df, schema) for df in dfs]
    return union_by_name(conformed) if conformed else schemas.empty_table(spark, schema)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`csv_writer` output losslessly, distinguishing empty strings from nulls."""
    reader = spark.read.options(
        **READ_OPTIONS, multiLine=True, nullValue=_NULL_SENTINEL
    )
    return reader.csv(path, schema=schema, enforceSchema=False)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for the CSV dialect of :func:`read_csv`.

    Nulls are written as empty fields and empty strings as ``""``. Each task rolls over to a new
    file, with its own header, after every ``ROWS_PER_FILE`` rows.
    """
    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    writer = (
        format_doubles(df)
        .write.format("csv")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
    )
    return writer.options(**DIALECT, timestampNTZFormat=timestamp_format)


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group the files that Spark lists by lowercased header, reading only each header line."""
    files = sorted(
        map(unquote, spark.read.text(path, recursiveFileLookup=True).inputFiles())
    )
    files_by_header = defaultdict(list)
    for file, line in zip(
        files, run_concurrently(spark, partial(storage.first_line, spark), files)
    ):
        if line is not None:
            files_by_header[
                tuple(name.strip().lower() for name in next(csv.reader([line])))
            ].append(file)
    return files_by_header


def _align_schema_to_header(
    schema: StructType, header: tuple[str, ...], file: str
) -> StructType:
    """Reorder the schema's fields to match a header, adding string fields for extra columns."""
    fields = {field.name.lower(): field for field in schema}
    missing_or_duplicate = [
        field.name for name, field in fields.items() if header.count(name) != 1
    ]
    if missing_or_duplicate:
        raise ValueError(
            f"The header of {file} lacks or repeats: {', '.join(missing_or_duplicate)}"
        )
    return StructType(
        [
            fields.get(name, StructField(f"_extra{i}", schemas.STRING))
            for i, name in enumerate(header)
        ]
    )
