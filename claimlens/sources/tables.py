"""Batch and streaming access to the source tables in a data folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.session import run_concurrently
from claimlens.sources import csv_files, schemas, storage
from claimlens.sources.versions import replace_folder

FORMATS = ("parquet", "csv")


class Tables:
    """A folder with one ``<table>.parquet`` or ``<table>.csv`` per table, as a file or a folder.

    With ``multiline=False``, large CSV files are read in parallel, but values must not contain
    line breaks.
    """

    def __init__(self, spark: SparkSession, folder: str, multiline: bool = True):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.multiline = multiline

    def format_of(self, name: str) -> str | None:
        """Return the table's format (``parquet`` or ``csv``), or None if it does not exist."""
        existing_formats = (
            fmt
            for fmt in FORMATS
            if storage.exists(self.spark, f"{self.folder}/{name}.{fmt}")
        )
        return next(existing_formats, None)

    def require(self, names: Iterable[str]) -> dict[str, str]:
        """Return each table's format, or raise ``FileNotFoundError`` listing all missing tables."""
        formats = {name: self.format_of(name) for name in names}
        missing = [name for name, fmt in formats.items() if fmt is None]
        if missing:
            raise FileNotFoundError(f"Missing from {self.folder}: {', '.join(missing)}")
        return formats

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        schema = schemas.TABLES[name]
        file_format = self.require([name])[name]
        path = f"{self.folder}/{name}.{file_format}"
        if file_format == "parquet":
            # Passing the schema to the reader would silently fill missing columns with nulls.
            return schemas.conform_to_schema(self.spark.read.parquet(path), schema)
        return csv_files.read_csv(self.spark, path, schema, self.multiline)

    def fingerprint(self, names: Iterable[str]) -> str:
        """Hash the path, size and modification time of the tables' files without opening them."""
        paths = [
            f"{self.folder}/{name}.{fmt}" for name, fmt in self.require(names).items()
        ]
        files = self.spark.read.format("binaryFile").load(
            paths, recursiveFileLookup=True
        )
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return files.agg(F.hex(F.zeroifnull(digest))).first()[0]

    def stream(self, name: str, max_batch_bytes: int = 64 << 30) -> DataFrame:
        """Read a table as a stream of its existing files and any added later.

        CSV files must have the declared columns in order, or the query fails.
        """
        file_format = self.require([name])[name]
        reader = self.spark.readStream.format(file_format).schema(schemas.TABLES[name])
        if file_format == "csv":
            reader = reader.options(
                **csv_files.READ_OPTIONS, multiLine=self.multiline, enforceSchema=False
            )
        # Streaming file sources accept only folders and globs. A glob also matches a single file.
        pattern = f"{storage.escape_glob(self.folder)}/{{{name}.{file_format}}}"
        return reader.option("maxBytesPerTrigger", max_batch_bytes).load(pattern)

    def export_csv(self, names: Iterable[str], folder: str) -> "Tables":
        """Export tables to another data folder as CSV, replacing any previous export."""

        def export_table(name: str) -> None:
            replace_folder(
                self.spark, csv_files.csv_writer(self.read(name)), folder, f"{name}.csv"
            )

        run_concurrently(self.spark, export_table, names)
        return Tables(self.spark, folder)
