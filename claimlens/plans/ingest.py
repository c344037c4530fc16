"""Ingest each CSV file exactly once into a typed table, quarantining malformed lines."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlens.operators.joins import anti_join
from claimlens.operators.stacking import union_by_name
from claimlens.sources import schemas
from claimlens.sources.lines import check_headers, parse_lines, read_lines
from claimlens.sources.storage import escape_glob, materialize
from claimlens.sources.versions import VersionedFolder

_METADATA_SCHEMA = schemas.build_schema(problem=schemas.STRING, status=schemas.STRING)


class IngestedTable:
    """An append-only table that is loaded incrementally from whole files.

    Each load stores its valid rows, rejected lines and file names in a single write, so they are
    committed atomically. Files are identified by name and assumed to be immutable.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._loads = VersionedFolder(spark, path)

    def load_folder(self, landing_dir: str, files_per_load: int = 50_000) -> None:
        """Load a folder's CSV files in batches. Previously loaded files are not opened."""
        listing_df = self.spark.read.format("binaryFile").load(
            landing_dir, pathGlobFilter="*.csv*"
        )
        files_df = listing_df.select(
            F.col("_metadata.file_path").alias("file_name"), "path"
        )
        new_files = materialize(self._not_loaded(files_df)).toLocalIterator()
        while paths := [
            escape_glob(row.path) for row in islice(new_files, files_per_load)
        ]:
            self._store(read_lines(self.spark, paths))

    def load_lines(self, lines: DataFrame) -> None:
        """Load a DataFrame of raw lines, skipping files that are already loaded."""
        new_lines = self._not_loaded(lines)
        if not new_lines.isEmpty():
            self._store(new_lines)

    def rows(self) -> DataFrame:
        """Return the valid, typed rows from all loads."""
        return self._stored().filter("status = 'good'").selectExpr(*self.schema.names)

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their source location, raw text and rejection reason."""
        return (
            self._stored()
            .filter("status = 'bad'")
            .select(*schemas.FILE_LINES.names, "problem")
        )

    def receipt(self) -> DataFrame:
        """Return each file's header, empty, good and bad line counts, which sum to its total."""
        grouped_by_file = self._stored().groupBy("file_name")
        return (
            grouped_by_file.pivot("status", ["header", "empty", "good", "bad"])
            .count()
            .fillna(0)
        )

    def _not_loaded(self, df: DataFrame) -> DataFrame:
        if self._loads.latest() is None:
            return df
        return anti_join(df, self._stored().filter("status = 'file'"), ["file_name"])

    def _store(self, lines: DataFrame) -> None:
        check_headers(lines, self.schema)
        parsed_df = parse_lines(lines, self.schema).withColumn(
            "raw_line", F.expr("if(status = 'good', NULL, raw_line)")
        )
        file_markers = (
            lines.select("file_name").distinct().withColumn("status", F.lit("file"))
        )
        self._loads.write(
            union_by_name([parsed_df, file_markers]), partition_by=["status"]
        )

    def _stored(self) -> DataFrame:
        fields = (
            schemas.FILE_LINES.fields + self.schema.fields + _METADATA_SCHEMA.fields
        )
        return self._loads.read_all(StructType(fields))
