"""Incremental refresh of the persisted executive KPI mart from claim revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.exact import count_where
from claimlens.marts import executive
from claimlens.marts.totals import CLAIM_SUMS, claim_measures, roll_up
from claimlens.operators.stacking import union_by_name
from claimlens.plans.claim_store import COMPACT_AFTER, ClaimStore, split_into_batches
from claimlens.session import run_concurrently
from claimlens.sources.storage import checkpoint
from claimlens.sources.versions import VersionedFolder

# Claim columns required to compute the quarterly totals.
CLAIM_COLUMNS = (
    "deduction_id",
    "fiscal_quarter",
    "deduction_amount",
    "invoice_amount",
    "is_valid",
    "is_disputed",
    "recovered_amount",
    "net_loss",
    "resolution_days",
)


class KpiStore:
    """Stores the KPI mart, its exact quarterly totals, and a column-pruned copy of the claims."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._claims = ClaimStore(spark, f"{path}/claims", CLAIM_COLUMNS)
        self._totals = VersionedFolder(spark, f"{path}/claim_totals")
        self._revenue = VersionedFolder(spark, f"{path}/revenue")
        self._mart = VersionedFolder(spark, f"{path}/executive_kpis")

    def create(self, claims: DataFrame, shipments: DataFrame) -> None:
        """Build and write the mart from the raw facts if it does not already exist."""
        if self._mart.latest() is not None:
            return
        write_jobs = [
            lambda: self._claims.create(claims),
            lambda: self._totals.write(
                _totals(claims).withColumn("last_merge", F.lit(0))
            ),
            lambda: self._revenue.write(executive.quarterly_revenue(shipments)),
        ]
        run_concurrently(self.spark, lambda job: job(), write_jobs)
        self._publish()

    def apply(self, revisions: DataFrame) -> list[str]:
        """Merge a batch of revisions, update the totals, and return the affected quarters.

        Each claim's old version is subtracted and its new version added in their respective
        quarters, so the cost scales with the batch size rather than the table size. The totals
        record the last merge they include, so a batch interrupted at any point is safe to retry.
        """
        self._claims.merge(revisions)
        previous = self._totals.read()
        changes = self._claims.changes_after(
            previous.agg(F.max("last_merge")).first()[0] or 0
        )
        deltas = checkpoint(
            union_by_name([_totals(changes.after), _totals(changes.before, "-")])
        )
        totals = roll_up(
            union_by_name([previous.drop("last_merge"), deltas]), ["fiscal_quarter"]
        )
        self._totals.write(totals.withColumn("last_merge", F.lit(changes.last_merge)))
        self._publish()
        # Compaction discards old claim versions, so it must run after the totals are written.
        self._claims.compact(COMPACT_AFTER)
        return sorted({row.fiscal_quarter for row in deltas.collect()}, key=str)

    def read(self) -> DataFrame:
        """Read the latest version of the mart."""
        return self._mart.read(executive.SCHEMA)

    def _publish(self) -> None:
        # Recompute rates and trends from the small totals table, so a change in one quarter
        # propagates to the next quarter's trend.
        sums = {
            name: F.expr(f"if({name}_terms > 0, {name}, NULL)") for name in CLAIM_SUMS
        }
        totals = self._totals.read().filter("claims > 0").withColumns(sums)
        quarters = executive.join_quarter_revenue(totals, self._revenue.read())
        self._mart.write(executive.kpis_from_totals(quarters))


def _totals(claims: DataFrame, sign: str = "+") -> DataFrame:
    """Aggregate claims by quarter, counting each sum's terms to distinguish an empty sum from 0."""
    measures = claim_measures() | {
        f"{name}_terms": count_where(f"isnotnull({column}) AND {condition}")
        for name, (column, condition) in CLAIM_SUMS.items()
    }
    totals = claims.groupBy("fiscal_quarter").agg(
        *(measures[n].alias(n) for n in measures)
    )
    return totals.selectExpr(
        "fiscal_quarter", *(f"{sign}{name} AS {name}" for name in measures)
    )


def refresh_executive_kpis(
    claims: DataFrame,
    shipments: DataFrame,
    revisions: DataFrame,
    path: str,
    batches: int = 2,
) -> KpiStore:
    """Create the mart at ``path`` if it does not exist, then apply the revision log in batches."""
    store = KpiStore(claims.sparkSession, path)
    store.create(claims, shipments)
    for batch in split_into_batches(revisions, batches):
        store.apply(batch)
    return store
