"""Test upserting revisions into the claim store and incrementally updating the KPI mart."""

from datetime import datetime

import pytest

from claimlens.models.dataset import Dataset
from claimlens.plans import queries
from claimlens.plans.claim_store import ClaimStore, split_into_batches
from claimlens.plans.kpi_store import CLAIM_COLUMNS, KpiStore
from claimlens.sources import schemas
from tests.support import (
    assert_same_rows,
    make_df,
    count_input_rows,
    run_duckdb_sql,
    run_reference_query,
    values,
)

Q1, Q2, Q3, Q4 = (f"FY2024Q{number}" for number in (1, 2, 3, 4))


def claim(deduction_id, amount, quarter=Q1):
    return {
        "deduction_id": deduction_id,
        "deduction_amount": amount,
        "fiscal_quarter": quarter,
    }


def make_revision(revision_id, day, *claim_values):
    revised_at = datetime(2025, 1, day) if day else None
    return {
        "revision_id": revision_id,
        "revised_at": revised_at,
        **claim(*claim_values),
    }


@pytest.fixture
def log(spark):
    return lambda *rows: make_df(spark, schemas.REVISIONS, rows)


def test_batch_sizes_sum_to_revision_count(spark, odd_dir):
    revisions = Dataset(spark, odd_dir).revisions
    batch_sizes = [batch.count() for batch in split_into_batches(revisions, 4)]
    assert len(batch_sizes) == 4 and sum(batch_sizes) == revisions.count()


def test_merge_result_is_unaffected_by_batch_order_replay_and_compaction(
    spark, odd_dir, tmp_path
):
    dataset = Dataset(spark, odd_dir)
    first, second, third = split_into_batches(dataset.revisions, 3)
    store = ClaimStore(spark, str(tmp_path))
    store.create(dataset.raw_claims)
    store.merge(third)
    store.compact()
    assert store.pending_merges() == 0
    for batch in (first, third, second):
        store.merge(batch)
    expected = run_reference_query(odd_dir, "upsert_deductions")
    assert_same_rows(store.read().drop("revised_at"), expected)
    store.compact()
    assert_same_rows(store.read().drop("revised_at"), expected)
    null_id_sql = (
        "SELECT DISTINCT * FROM deduction_revisions WHERE deduction_id IS NULL"
    )
    assert_same_rows(store.rejected(), run_duckdb_sql(odd_dir, null_id_sql))


def test_older_revision_does_not_overwrite_newer(spark, log, tmp_path):
    store = ClaimStore(spark, str(tmp_path))
    claims = [
        claim("A", 1.0),
        claim("A", 2.0),
        claim("B", 3.0),
        claim("B", 3.0),
        claim(None, 4.0),
    ]
    store.create(make_df(spark, schemas.DEDUCTIONS, claims))
    store.merge(log(make_revision(5, 9, "A", 50.0), make_revision(6, 9, "A", None)))
    store.compact()
    store.merge(log(make_revision(7, 8, "A", 70.0), make_revision(8, None, "A", 80.0)))
    store.merge(log(make_revision(9, None, "C", 0.0), make_revision(10, 1, None, 5.0)))
    merged_df = store.read().orderBy("deduction_id")
    assert values(merged_df, "deduction_id", "deduction_amount", "revision_id") == [
        (None, 4.0, None),
        ("A", None, 6),
        ("B", 3.0, None),
        ("B", 3.0, None),
        ("C", 0.0, 9),
    ]


def test_only_affected_quarters_are_recomputed(spark, log, tmp_path):
    claims = [claim("A", 10.0, Q1), claim("B", 20.0, Q2), claim("C", 15.0, Q3)]
    store = KpiStore(spark, str(tmp_path))
    store.create(
        make_df(spark, schemas.DEDUCTIONS, claims),
        make_df(spark, schemas.SHIPMENTS, []),
    )
    columns = (
        "fiscal_quarter",
        "gross_deductions",
        "deduction_qoq_change",
        "trend_direction",
    )
    assert values(store.read().orderBy("fiscal_quarter"), *columns)[2] == (
        Q3,
        15,
        -5,
        "better",
    )

    assert store.apply(log(make_revision(1, 1, "B", 7.0, Q4))) == [Q2, Q4]
    assert values(store.read().orderBy("fiscal_quarter"), *columns) == [
        (Q1, 10, 0, "better"),
        (Q3, 15, 5, "worse"),
        (Q4, 7, -8, "better"),
    ]
    assert store.apply(log(make_revision(2, 1, None, 7.0, Q1))) == []


def test_former_quarters_of_claim_are_not_recomputed_again(spark, log, tmp_path):
    store = KpiStore(spark, str(tmp_path))
    claims = make_df(
        spark, schemas.DEDUCTIONS, [claim("A", 1.0), claim("A", 1.0), claim("B", None)]
    )
    store.create(claims, make_df(spark, schemas.SHIPMENTS, []))
    assert store.apply(log(make_revision(1, 1, "A", 2.0, Q2))) == [Q1, Q2]
    assert store.apply(log(make_revision(2, 2, "A", 3.0, Q3))) == [Q2, Q3]
    ClaimStore(spark, f"{tmp_path}/claims", CLAIM_COLUMNS).compact()
    assert store.apply(
        log(make_revision(3, 4, "A", 4.0, Q3), make_revision(4, 3, "A", 9.0, Q4))
    ) == [Q3]
    totals = values(
        store.read().orderBy("fiscal_quarter"), "fiscal_quarter", "gross_deductions"
    )
    assert totals == [(Q1, None), (Q3, 4)]


def test_small_batch_avoids_full_store_scan(spark, log, tmp_path):
    filler_df = spark.range(1_000_000).selectExpr("hex(xxhash64(id)) AS deduction_id")
    claims = filler_df.unionByName(
        make_df(spark, schemas.DEDUCTIONS, [claim("A", 1.0)]), True
    )
    store = KpiStore(spark, str(tmp_path))
    store.create(claims, make_df(spark, schemas.SHIPMENTS, []))
    assert (
        count_input_rows(
            spark, lambda: store.apply(log(make_revision(1, 1, "A", 2.0, Q2)))
        )
        < 50_000
    )
    assert values(store.read().dropna(subset="fiscal_quarter"), "gross_deductions") == [
        2
    ]
