"""Tests comparing estimates and samples with exact results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimlens.analysis import estimates, queries
from claimlens.audits.claims import audit_sample
from claimlens.models.dataset import Dataset
from tests.support import assert_same_rows, collect_rows, run_reference_query, values


@pytest.fixture(scope="module", params=["odd_dir", "larger_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def claims(folder):
    return run_reference_query(folder, "staged_claims")


def test_shipment_estimates_are_invariant_to_duplicates_order_and_batching(spark):
    def estimate(*batches):
        first, *rest = map(estimates.shipment_sketches, batches)
        sketches = first.union(rest[0]) if rest else first
        return set(
            values(estimates.approx_claimed_shipments(sketches), "approx_shipments")
        )

    claims = spark.range(0, 40_000, 1, 1).selectExpr(
        "'R' AS retailer_id",
        "'FY2024Q1' AS fiscal_quarter",
        "string(id) AS shipment_id",
    )
    shuffled = (
        claims.union(claims).repartition(5).sortWithinPartitions(F.desc("shipment_id"))
    )
    assert len(estimate(claims)) == 1
    assert estimate(claims) == estimate(shuffled) == estimate(claims.limit(900), claims)


def test_sample_depends_only_on_seed(spark, odd_dir):
    claims = Dataset(spark, odd_dir).claims
    sample = collect_rows(audit_sample(claims, seed=1))
    assert_same_rows(audit_sample(claims.union(claims).repartition(5), seed=1), sample)
    other_seed_ids = values(audit_sample(claims, seed=2), "deduction_id")
    assert set(other_seed_ids) != {row["deduction_id"] for row in sample}


def test_ids_are_sampled_uniformly(spark):
    claims = spark.range(20_000).selectExpr(
        "string(id div 10) AS retailer_id",
        "string(id % 10) AS deduction_id",
        "false AS is_valid",
    )
    id_counts = Counter(values(audit_sample(claims, size=3), "deduction_id"))
    assert sorted(id_counts) == list("0123456789")
    assert all(count == pytest.approx(600, abs=80) for count in id_counts.values())
