"""Append-only Parquet tables with idempotent micro-batch writes."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from claimlens.operators.lookups import indexed_writer
from claimlens.operators.stacking import union_by_name
from claimlens.sources import storage
from claimlens.sources.schemas import empty_table
from claimlens.sources.versions import VersionedFolder

COMPACTION_INTERVAL = 16


class BatchLog:
    """A table with one folder per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def save(
        self, batch_id: int, writer_factory: Callable[[], DataFrameWriter]
    ) -> None:
        """Build and run a batch's writer, unless a previous attempt already committed the batch."""
        attempts = self._attempts(batch_id)
        if attempts.latest() is None:
            attempts.save(writer_factory())

    def read(self, batch_ids: range | None = None) -> DataFrame:
        """Read all committed batches, or only ``batch_ids``, which must all be committed."""
        if batch_ids is None:
            pattern = f"{storage.escape_glob(self.path)}/batch=*/version=*/_SUCCESS"
            paths = [
                marker.rpartition("/")[0]
                for marker in storage.glob_paths(self.spark, pattern)
            ]
        else:
            paths = [self._attempts(batch_id).latest() for batch_id in batch_ids]
            if None in paths:
                raise FileNotFoundError(
                    f"{self.path} lacks batch {batch_ids[paths.index(None)]}"
                )
        if not paths:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def _attempts(self, batch_id: int) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/batch={batch_id}")


class CompactedLog:
    """A batch log with tiered compaction, for efficient lookups by ``key`` as history grows.

    Every ``merge_every`` batches are compacted into one run, every ``merge_every`` runs into a run
    at the next level, and so on. Folders per read and write amplification grow logarithmically with
    the number of batches. Superseded runs are no longer read by later batches, but are not deleted.
    """

    def __init__(
        self,
        batches: BatchLog,
        key: str,
        *partition_by: str,
        merge_every: int = COMPACTION_INTERVAL,
    ):
        if merge_every < 2:
            raise ValueError(f"A run needs at least two batches, not {merge_every}")
        self.batches = batches
        self.key = key
        self.partition_by = partition_by
        self.merge_every = merge_every

    def add(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        self.batches.save(
            batch_id, lambda: indexed_writer(batch_df, self.key, *self.partition_by)
        )
        return self.batches.read(range(batch_id, batch_id + 1))

    def before(self, end_id: int) -> DataFrame:
        """Read all batches before batch ``end_id``, using the largest runs that cover them."""
        run_ids_by_level = []
        while end_id or not run_ids_by_level:
            next_level_run_count = end_id // self.merge_every
            run_ids_by_level.append(
                range(next_level_run_count * self.merge_every, end_id)
            )
            end_id = next_level_run_count
        return union_by_name(
            self._runs(level, run_ids) for level, run_ids in enumerate(run_ids_by_level)
        )

    def _runs(self, level: int, run_ids: range) -> DataFrame:
        """Read the given runs at ``level``, first compacting any that do not exist yet."""
        if not level:
            return self.batches.read(run_ids)
        path = f"{self.batches.path}_by_{self.merge_every**level}"
        run_log = BatchLog(self.batches.spark, path, self.batches.schema)
        for run_id in run_ids:
            run_log.save(run_id, partial(self._merger, level, run_id))
        return run_log.read(run_ids)

    def _merger(self, level: int, run_id: int) -> DataFrameWriter:
        start_id = run_id * self.merge_every
        df = self._runs(level - 1, range(start_id, start_id + self.merge_every))
        # Rebalancing colocates each key in one file, but splits skewed keys across several.
        return indexed_writer(
            df.hint("rebalance", self.key), self.key, *self.partition_by
        )
