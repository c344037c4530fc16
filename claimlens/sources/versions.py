"""Versioned output folders with atomic commits.

Spark's overwrite mode deletes the old files before writing the new ones, so a failure in between
leaves readers with no data. Instead, each write goes to a new numbered subfolder, which is
considered committed only once Spark has written its ``_SUCCESS`` marker.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from claimlens.sources import schemas, storage

_VERSION_PATTERN = re.compile(r"version=[0-9]{8}")


def version_number(path: str) -> int:
    """Parse the version number from a version path."""
    return int(path.rpartition("=")[2])


def replace_folder(
    spark: SparkSession, writer: DataFrameWriter, parent: str, name: str
) -> str:
    """Replace ``<parent>/<name>`` with the writer's output, for readers that need a fixed path.

    Files are staged under ``<parent>/_history/<name>`` and moved into place once complete.
    The replaced files are archived there and never deleted.
    """
    path = f"{parent.rstrip('/')}/{name}"
    version_path = VersionedFolder(
        spark, f"{parent.rstrip('/')}/_history/{name}"
    ).next_path()
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
        f"{version_path}/new"
    )
    if storage.exists(spark, path):
        storage.move(spark, path, f"{version_path}/replaced")
    storage.move(spark, f"{version_path}/new", path)
    return path


class VersionedFolder:
    """A folder of ``version=00000001``, ``version=00000002``, ... with one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: list[str] = []

    def finished(self) -> list[str]:
        """Return the paths of all committed versions, oldest first."""
        return [path for path in self._started() if self._is_finished(path)]

    def latest(self) -> str | None:
        """Return the path of the latest committed version, or None."""
        return next(filter(self._is_finished, reversed(self._started())), None)

    def next_path(self) -> str:
        """Return the path of the next unused version."""
        existing_paths = self._started()
        next_version = version_number(existing_paths[-1]) + 1 if existing_paths else 1
        return f"{self.path}/version={next_version:08d}"

    def save(self, writer: DataFrameWriter) -> str:
        """Save a configured writer's output as the next version and return its path."""
        path = self.next_path()
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.mode("errorifexists").save(path)
        self._written.append(path)
        return path

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as Parquet to the next version and return its path."""
        return self.save(df.write.format("parquet").partitionBy(*partition_by))

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the latest committed version as Parquet."""
        path = self.latest()
        if path is None:
            raise FileNotFoundError(
                f"Nothing has been completely written to {self.path}"
            )
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(path)

    def read_all(
        self, schema: StructType, paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all committed Parquet versions, or only ``paths``, as an append-only log."""
        paths = self.finished() if paths is None else paths
        if not paths:
            return schemas.empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).drop("version")

    def drop_own_versions(self, keep: int) -> None:
        """Delete all but the latest ``keep`` versions written by this instance."""
        while len(self._written) > keep:
            file_system, jvm_path = storage.hadoop_path(
                self.spark, self._written.pop(0)
            )
            file_system.delete(jvm_path, True)

    def _started(self) -> list[str]:
        names = storage.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}" for name in names if _VERSION_PATTERN.fullmatch(name)
        ]

    def _is_finished(self, path: str) -> bool:
        return storage.exists(self.spark, f"{path}/_SUCCESS")
