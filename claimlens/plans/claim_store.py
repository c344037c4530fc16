"""A merge-on-read claims table that is kept up to date from the revision log.

Rewriting a large table for every batch would be too expensive. A merge therefore stores only the
batch's latest revision per claim, reads apply those to the base table, and
:meth:`ClaimStore.compact` periodically writes them into a new base. The latest revision is chosen
by its own timestamp and id, so merges are idempotent and independent of batch boundaries and order.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from claimlens.functions.periods import QUARTER_LABEL_PATTERN
from claimlens.operators.joins import anti_join
from claimlens.operators.lookups import indexed_writer, prefilter_by_keys
from claimlens.operators.stacking import union_by_name
from claimlens.sources import schemas
from claimlens.sources.storage import materialize
from claimlens.sources.versions import VersionedFolder, version_number

# The jobs compact a store once this many merges are pending.
COMPACT_AFTER = 100

# Version numbers have eight digits.
_MERGES_PER_BASE = 10**8


class ChangeSet(NamedTuple):
    """The state of the affected claims ``before`` and ``after`` the merges up to ``last_merge``."""

    before: DataFrame
    after: DataFrame
    last_merge: int


def period() -> Column:
    """Return a claim's partition value: its fiscal quarter, or ``other`` for an invalid label."""
    quarter = F.col("fiscal_quarter")
    return F.when(quarter.rlike(QUARTER_LABEL_PATTERN), quarter).otherwise("other")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each claim id.

    A null ``revised_at`` counts as oldest, and ``revision_id`` breaks ties.
    """
    latest_revision = F.expr(
        "max_by(struct(*), struct(revised_at, revision_id)) AS winner"
    )
    return revisions.groupBy("deduction_id").agg(latest_revision).select("winner.*")


def split_into_batches(revisions: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split the revision log into consecutive ranges of revision ids."""
    if num_batches < 1:
        raise ValueError("There must be at least one batch")
    min_id, max_id = revisions.agg(F.min("revision_id"), F.max("revision_id")).first()
    if min_id is None:
        return
    step = (max_id - min_id) // num_batches + 1
    for start in range(min_id, max_id + 1, step):
        yield revisions.filter(
            F.col("revision_id").between(start, min(start + step - 1, max_id))
        )


class ClaimStore:
    """Raw claims with their revisions applied.

    ``columns`` selects the columns to store. It must include ``deduction_id`` and
    ``fiscal_quarter``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = schemas.DEDUCTIONS.names,
    ):
        self.spark = spark
        self.path = path
        self.columns = list(columns)
        claim_fields = [schemas.DEDUCTIONS[name] for name in columns]
        self.schema = StructType(claim_fields + schemas.REVISION_METADATA.fields)
        self._base = VersionedFolder(spark, f"{path}/base")
        self._rejected = VersionedFolder(spark, f"{path}/rejected")

    def create(self, claims: DataFrame) -> None:
        """Initialize the base table from ``claims`` if it does not exist yet."""
        if self._base.latest() is None:
            _, pending_revisions = self._stored()
            self._write_base(self._revise(claims, pending_revisions))

    def merge(self, revisions: DataFrame) -> None:
        """Upsert a batch of revisions, quarantining those with a null claim id."""
        rejected_df = revisions.filter("isnull(deduction_id)")
        if not rejected_df.isEmpty():
            self._rejected.write(rejected_df)
        valid_df = revisions.filter("isnotnull(deduction_id)").selectExpr(
            *self.schema.names
        )
        self._change_log(self._base.latest()).write(get_latest_revisions(valid_df))

    def read(self, periods: Sequence[str] | None = None) -> DataFrame:
        """Return the current claims with revision metadata, which is null for unrevised claims.

        With ``periods``, return only the claims now in those partitions, using partition pruning.
        """
        base_df, pending_revisions = self._stored()
        compacted_revisions = base_df.filter("state = 'revised'").selectExpr(
            *self.schema.names
        )
        revisions = union_by_name([compacted_revisions, pending_revisions])
        original_df = base_df.filter("state = 'booked'")
        if periods is None:
            return self._revise(original_df, revisions)
        current_df = self._revise(
            original_df.filter(F.col("period").isin(*periods)), revisions
        )
        return current_df.filter(period().isin(*periods))

    def changes_after(self, merge_id: int) -> ChangeSet | None:
        """Return the changes from pending merges after ``merge_id``, or None if there are none.

        Only the affected claims are fetched. Merge ids are positive and increase monotonically
        across compactions.
        """
        base_path = self._base.latest()
        change_log = self._change_log(base_path)
        offset = _MERGES_PER_BASE * (version_number(base_path) if base_path else 0)
        merge_ids = {
            path: offset + version_number(path) for path in change_log.finished()
        }
        if max(merge_ids.values(), default=0) <= merge_id:
            return None
        prior_revisions = change_log.read_all(
            self.schema, [path for path, n in merge_ids.items() if n <= merge_id]
        )
        new_revisions = change_log.read_all(
            self.schema, [path for path, n in merge_ids.items() if n > merge_id]
        )

        stored_df = union_by_name(
            [self._read_base(base_path).selectExpr(*self.schema.names), prior_revisions]
        )
        matched_df = prefilter_by_keys(stored_df, new_revisions, "deduction_id").join(
            new_revisions, "deduction_id", "left_semi"
        )
        affected_df = materialize(matched_df)
        revised_df = affected_df.filter("isnotnull(revision_id)")
        before_df = self._revise(affected_df.filter("isnull(revision_id)"), revised_df)
        return ChangeSet(
            before_df,
            get_latest_revisions(union_by_name([revised_df, new_revisions])),
            max(merge_ids.values()),
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined revisions, deduplicated."""
        return self._rejected.read_all(schemas.REVISIONS).distinct()

    def pending_merges(self) -> int:
        """Return the number of uncompacted merges that a read has to apply."""
        return len(self._change_log(self._base.latest()).finished())

    def compact(self, min_merges: int = 1) -> None:
        """Write the current table as the new base if at least ``min_merges`` merges are pending."""
        if self.pending_merges() >= min_merges:
            self._write_base(self.read())
            self._base.drop_own_versions(keep=2)

    def _revise(self, original_df: DataFrame, revisions: DataFrame) -> DataFrame:
        unchanged_df = anti_join(
            original_df.selectExpr(*self.columns), revisions, ["deduction_id"]
        )
        return union_by_name([get_latest_revisions(revisions), unchanged_df])

    def _write_base(self, df: DataFrame) -> None:
        partition_columns = {
            "period": period(),
            "state": F.expr("nvl2(revision_id, 'revised', 'booked')"),
        }
        self._base.save(
            indexed_writer(
                df.withColumns(partition_columns), "deduction_id", *partition_columns
            )
        )

    def _stored(self) -> tuple[DataFrame, DataFrame]:
        """Return the base and its change log, consistent even under a concurrent compaction."""
        base_path = self._base.latest()
        return self._read_base(base_path), self._change_log(base_path).read_all(
            self.schema
        )

    def _read_base(self, base_path: str | None) -> DataFrame:
        partition_fields = [
            StructField(name, schemas.STRING) for name in ("period", "state")
        ]
        schema = StructType(self.schema.fields + partition_fields)
        if base_path is None:
            return schemas.empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(base_path)

    def _change_log(self, base_path: str | None) -> VersionedFolder:
        # Each base version has its own log, so committing a new base also supersedes the old log.
        base_version = version_number(base_path) if base_path else 0
        return VersionedFolder(self.spark, f"{self.path}/changes/base-{base_version}")


def upsert_deductions(
    claims: DataFrame, revisions: DataFrame, path: str, num_batches: int = 3
) -> ClaimStore:
    """Initialize the store at ``path`` from the raw claims if needed, then upsert the revisions."""
    store = ClaimStore(claims.sparkSession, path)
    store.create(claims)
    for batch in split_into_batches(revisions, num_batches):
        store.merge(batch)
    store.compact(COMPACT_AFTER)
    return store
