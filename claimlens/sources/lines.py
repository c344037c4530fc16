"""Read raw CSV files as a table of lines, so that even a single large file is parsed in parallel.

A lines table has ``file_name``, ``line_no`` and ``raw_line``. Line 1 of each file is its header.
Multiline records are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlens.functions.csv_fields import (
    matches_type_format,
    parse_field,
    split_fields,
)
from claimlens.functions.exact import count_where
from claimlens.functions.text import names_where
from claimlens.operators.joins import attach
from claimlens.operators.sizing import prepare_for_reuse
from claimlens.sources.storage import materialize

# Types ordered from narrowest to widest, and the allowed (from, to) promotions between them.
INFERRED_TYPES = ("boolean", "bigint", "double", "date", "timestamp", "string")
TYPE_PROMOTIONS = (("bigint", "double"), ("date", "timestamp"))

# Maximum number of files listed in an error message.
_MAX_FILES_IN_ERROR = 10


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files or folders into a lines table. All line endings are supported.

    Spark splits large files into blocks. A line's number is its position within its block plus the
    line count of the preceding blocks.
    """
    block_keys = ["file_name", "block_start"]
    lines = materialize(
        spark.read.text(paths).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("raw_line"),
        )
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("block_start")
    block_offsets = prepare_for_reuse(
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last"))
        .select(
            *block_keys,
            (F.sum("lines").over(cumulative_window) - F.col("last")).alias("shift"),
        )
    )
    return attach(lines, block_offsets, block_keys, in_file_order=True).selectExpr(
        "file_name", "position + shift AS line_no", "raw_line"
    )


def check_headers(lines: DataFrame, schema: StructType) -> None:
    """Raise ``ValueError`` if any file's header does not match the schema's columns in order."""
    header_matches = split_fields("raw_line").eqNullSafe(F.lit(schema.names))
    invalid_files = (
        lines.filter("line_no = 1")
        .filter(~header_matches)
        .select("file_name")
        .take(_MAX_FILES_IN_ERROR)
    )
    if invalid_files:
        file_names = ", ".join(row.file_name for row in invalid_files)
        raise ValueError(
            f"Expected the header {','.join(schema.names)} in: {file_names}"
        )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the schema's columns and a ``status`` of ``header``, ``empty``, ``good`` or ``bad``.

    A line is ``good`` if it has one field per column and each field is empty or parses as the
    column's type. For a ``bad`` line, ``problem`` describes the parse error.
    """
    field_exprs = {
        field.name: f"get(fields, {index})" for index, field in enumerate(schema)
    }
    parsed_columns = {
        f.name: parse_field(field_exprs[f.name], f.dataType.simpleString())
        for f in schema
    }
    unparsed_names = names_where(
        {name: f"isnull({name}) AND {expr} != ''" for name, expr in field_exprs.items()}
    )
    parse_error = (
        F.when(F.expr("line_no = 1 OR raw_line = ''"), None)
        .when(F.isnull("fields"), "broken quoting")
        .when(
            F.size("fields") != len(schema),
            F.format_string("%d fields", F.size("fields")),
        )
        .otherwise(F.concat(F.lit("unreadable "), unparsed_names))
    )
    status = (
        F.when(F.expr("line_no = 1"), "header")
        .when(F.expr("raw_line = ''"), "empty")
        .when(F.isnull("problem"), "good")
        .otherwise("bad")
    )
    return (
        lines.withColumn("fields", split_fields("raw_line"))
        .withColumns(parsed_columns)
        .withColumn("problem", parse_error)
        .withColumn("status", status)
        .drop("fields")
    )


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value, for each column of each file.

    There is no sampling, so a single ``n/a`` makes its column a string. Lines whose field count
    differs from the header's are ignored, and columns with no values default to string.
    """

    def explode_fields(df: DataFrame) -> DataFrame:
        return df.withColumn("fields", split_fields("raw_line")).selectExpr(
            "file_name",
            "size(fields) AS width",
            "posexplode_outer(fields) AS (place, text)",
        )

    type_rank = INFERRED_TYPES.index
    narrowest_type_rank = (
        F.when(F.expr("text = ''"), None)
        .when(F.expr(matches_type_format("text", "boolean")), type_rank("boolean"))
        .when(F.expr(matches_type_format("text", "bigint")), type_rank("bigint"))
        .when(F.expr(matches_type_format("text", "double")), type_rank("double"))
        .when(F.isnotnull(parse_field("text", "date")), type_rank("date"))
        .when(F.isnotnull(parse_field("text", "timestamp_ntz")), type_rank("timestamp"))
        .otherwise(type_rank("string"))
    )
    # Grouping by field count (width) defers the join with the headers until after aggregation.
    join_keys = ["file_name", "width", "place"]
    column_stats = (
        explode_fields(lines.filter("line_no > 1"))
        .withColumn("fit", narrowest_type_rank)
        .groupBy(*join_keys)
        .agg(
            F.min("fit").alias("narrowest"),
            F.max("fit").alias("widest"),
            count_where("text != ''").alias("value_count"),
            count_where("text = ''").alias("null_count"),
        )
    )
    can_promote = " OR ".join(
        f"(narrowest = {type_rank(a)} AND widest = {type_rank(b)})"
        for a, b in TYPE_PROMOTIONS
    )
    return (
        explode_fields(lines.filter("line_no = 1"))
        .dropna(subset="place")
        .join(column_stats, join_keys, "left")
        .selectExpr(
            "file_name",
            "place + 1 AS column_no",
            "text AS column_name",
            f"if(narrowest = widest OR {can_promote}, array{INFERRED_TYPES}[widest], 'string')"
            " AS inferred_type",
            "zeroifnull(value_count) AS value_count",
            "zeroifnull(null_count) AS null_count",
        )
    )
