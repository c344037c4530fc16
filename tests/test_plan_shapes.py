"""Test physical plan properties that matter at scale but are not visible in query results."""

import re
from datetime import date, datetime
from unittest.mock import Mock

import pytest

from claimlens import catalog
from claimlens.marts.definitions import EXECUTIVE, MARTS
from claimlens.models.dataset import Dataset
from claimlens.plans.claim_store import ClaimStore
from claimlens.session import changed_settings
from claimlens.sources import csv_files, schemas
from tests.support import LARGE_INPUT_CONF, add_parquet_file, count_input_rows

QUERIES = catalog.queries()
READ_ONLY_PACKAGES = ("models", "reports", "audits", "analysis")
READ_ONLY = [
    name
    for name, query in QUERIES.items()
    if query.__module__
    in [f"claimlens.{package}.queries" for package in READ_ONLY_PACKAGES]
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_cartesian_joins_or_python_udfs(
    spark, odd_dir, plan_of, either_size, name
):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.model)
def test_mart_scans_each_input_at_most_once(spark, odd_dir, plan_of, mart):
    scanned = re.findall(
        r"Location: .*/(\w+)\.parquet", plan_of(mart.from_raw(spark, odd_dir))
    )
    assert len(scanned) == len(set(scanned))


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        *((mart.model, 1) for mart in MARTS),
        ("materialize_marts", 1),
        ("leakage_cube", 2),
    ],
)
def test_claims_scan_count_across_all_jobs(
    spark, only_claims, as_if_large, name, passes
):
    rows_read = count_input_rows(
        spark, lambda: QUERIES[name](spark, only_claims).collect()
    )
    assert round(rows_read / 100_000, 1) == passes


def test_marts_do_not_scan_retailer_by_warehouse_aggregates(spark, tmp_path):
    claims = [
        {
            "retailer_id": f"R{retailer}",
            "warehouse_id": f"W{warehouse}",
            "deduction_amount": 1.0,
        }
        for retailer in range(200)
        for warehouse in range(200)
    ]
    for name in schemas.TABLES:
        add_parquet_file(tmp_path, name, claims if name == "fact_deductions" else [])
    rows_read = count_input_rows(
        spark, lambda: QUERIES["materialize_marts"](spark, str(tmp_path)).collect()
    )
    assert len(claims) <= rows_read < 1.1 * len(claims)


@pytest.mark.parametrize(("settings", "sampled"), [({}, 0), (LARGE_INPUT_CONF, 4)])
def test_only_large_marts_sort_with_range_partitioning(
    spark, odd_dir, plan_of, monkeypatch, settings, sampled
):
    writer = Mock(wraps=csv_files.csv_writer)
    monkeypatch.setattr(csv_files, "csv_writer", writer)
    with changed_settings(spark, settings):
        QUERIES["materialize_marts"](spark, odd_dir)
        plans = [plan_of(call.args[0]) for call in writer.call_args_list]
    assert len(plans) == len(MARTS)
    assert sum("Arguments: rangepartitioning" in plan for plan in plans) == sampled


@pytest.fixture(scope="module")
def only_claims(tmp_path_factory):
    """Create a dataset with 100,000 claims and a negligible number of rows in other tables."""
    data_dir = tmp_path_factory.mktemp("claims")
    for name in schemas.TABLES:
        add_parquet_file(data_dir, name, [])
    shipment = {"shipment_id": "S", "warehouse_id": "W", "fiscal_quarter": "FY2024Q1"}
    claim = shipment | {"deduction_id": "D", "deduction_amount": 1.0}
    add_parquet_file(data_dir, "fact_deductions", [claim] * 100_000)
    add_parquet_file(data_dir, "fact_shipments", [shipment] * 2)
    return str(data_dir)


def test_revenue_scan_is_pruned_to_two_columns(spark, odd_dir, plan_of):
    plan = plan_of(EXECUTIVE.from_raw(spark, odd_dir))
    assert "ReadSchema: struct<invoice_amount:double,fiscal_quarter:string>" in plan


def test_salting_preserves_column_pruning(spark, odd_dir, plan_of, as_if_large):
    plan = plan_of(QUERIES["claim_lag_triangle"](spark, odd_dir))
    assert "_left_salt" in plan
    assert "reason_description" not in plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("stage_deductions", "GreaterThan(deduction_amount,0.0)"),
        ("dispute_performance", "EqualTo(is_disputed,true)"),
    ],
)
def test_filters_are_pushed_down(spark, odd_dir, plan_of, name, pushed):
    assert pushed in plan_of(QUERIES[name](spark, odd_dir))


@pytest.mark.parametrize(
    "name", ["top_anomalies", "top_spikes", "fastest_growing_reasons"]
)
def test_top_k_reports_avoid_global_sort(spark, odd_dir, plan_of, name):
    assert "TakeOrderedAndProject" in plan_of(QUERIES[name](spark, odd_dir))


def test_audit_sample_is_limited_before_shuffle(spark, odd_dir, plan_of):
    assert "row_number(), 25, Partial" in plan_of(
        QUERIES["audit_sample"](spark, odd_dir)
    )


def test_reading_one_quarter_uses_partition_pruning(spark, odd_dir, plan_of, tmp_path):
    store = ClaimStore(spark, str(tmp_path))
    store.create(Dataset(spark, odd_dir).raw_claims)
    plan = plan_of(store.read(["FY2024Q1"]))
    assert re.search(r"PartitionFilters: .*period#\d+ = FY2024Q1", plan)


@pytest.fixture(scope="module")
def one_crowded_shipment(tmp_path_factory):
    """Create 100,000 claims and 100,000 shipments with one shipment ID (10 billion joined rows)."""
    data_dir = tmp_path_factory.mktemp("crowded")
    claim = {
        "deduction_id": "D",
        "shipment_id": "S",
        "reason_code": "OTIF-LATE",
        "deduction_amount": 1.0,
        "deduction_date": date(2024, 2, 1),
    }
    shipment = {
        "shipment_id": "S",
        "appointment_dt": datetime(2024, 1, 1),
        "on_time": False,
    }
    add_parquet_file(data_dir, "fact_deductions", [claim] * 100_000)
    add_parquet_file(data_dir, "fact_shipments", [shipment] * 100_000)
    for name in ("dim_retailers", "dim_warehouses", "dim_products", "dim_carriers"):
        add_parquet_file(data_dir, name, [])
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("root_cause_breakdown", "claims"),
        ("leakage_cube", "claims"),
        ("otif_claim_causes", "claims"),
        ("claim_lag_triangle", "claims"),
        ("carrier_scorecard", "late_penalty_amount"),
        ("warehouse_otif_correlation", "otif_amount"),
    ],
)
def test_aggregations_avoid_join_explosion(spark, one_crowded_shipment, name, column):
    assert QUERIES[name](spark, one_crowded_shipment).first()[column] == 10**10
