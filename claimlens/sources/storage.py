"""Hadoop file system helpers and shared storage for intermediate data."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

# Cap rows per file: Spark splits scans by byte size, and similar rows compress to very few bytes.
ROWS_PER_TEMP_FILE = 500_000


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first non-blank line of a plain or compressed UTF-8 file, or None."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    jvm_path = getattr(jvm, "org.apache.hadoop.fs.Path")(path)
    codec_streams = getattr(
        jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )
    stream = codec_streams.createInputStream(hadoop_conf, jvm_path)
    scanner = getattr(jvm, "java.util.Scanner")(stream, "UTF-8")
    try:
        while scanner.hasNextLine():
            if (line := scanner.nextLine().removeprefix("\ufeff")).strip():
                return line
        if scanner.ioException():
            raise OSError(f"Cannot read {path}: {scanner.ioException().getMessage()}")
        return None
    finally:
        scanner.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    file_system, jvm_path = hadoop_path(spark, target)
    if file_system.exists(jvm_path):
        raise FileExistsError(target)
    if not file_system.rename(hadoop_path(spark, source)[1], jvm_path):
        raise OSError(f"Cannot move {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.createNewFile(jvm_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(jvm_path)
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    return sorted(
        entry.getPath().toString() for entry in file_system.globStatus(jvm_path) or []
    )


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat paths as glob patterns."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def shared_folder(spark: SparkSession) -> str:
    """Return the intermediate data folder, which all executors share and survives executor loss.

    It must be configured unless running in local mode, which falls back to a temporary folder
    that is deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="claimlens-")
    file_system, jvm_path = hadoop_path(spark, folder)
    file_system.deleteOnExit(jvm_path)
    sc.setCheckpointDir(folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()


def create_session_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    folder = f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    file_system, jvm_path = hadoop_path(spark, folder)
    file_system.mkdirs(jvm_path)
    file_system.deleteOnExit(jvm_path)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new, empty folder in shared storage and delete it when the context exits."""
    folder = create_session_folder(spark, purpose)
    try:
        yield folder
    finally:
        file_system, jvm_path = hadoop_path(spark, folder)
        file_system.delete(jvm_path, True)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Prefer to :func:`checkpoint` for large results.

    Downstream steps benefit from column pruning and accurate size statistics. The files are deleted
    when the application exits, unless the caller supplies and manages an empty ``folder``.
    """
    path = f"{folder or create_session_folder(df.sparkSession, 'work')}/rows"
    df.write.option("maxRecordsPerFile", ROWS_PER_TEMP_FILE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
