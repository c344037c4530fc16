"""Test the more complex audits and analyses against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from claimlens.analysis import accruals, backtest, disputes, leakage, retailers, trends
from claimlens.audits import penalties, promotions, quality
from claimlens.audits import queries as audits
from claimlens.audits.claims import (
    attribute_to_shipment,
    claim_financials,
    double_billed_claims,
)
from claimlens.marts.definitions import MARTS, SOURCE_TABLES
from claimlens.models.staging import stage_deductions, stage_shipments
from claimlens.plans import ledger
from claimlens.sources import schemas
from tests.support import add_parquet_file, make_df, collect_rows, values

LISTING_KEY = {"retailer_id": "R", "sku_id": "P"}


@pytest.fixture
def claims(spark):
    defaults = {
        **LISTING_KEY,
        "deduction_id": "D",
        "shipment_id": "S",
        "reason_code": "PROMO-DISCREP",
        "deduction_amount": 100.0,
        "is_valid": False,
        "is_disputed": False,
    }

    def make_claims(*rows):
        return stage_deductions(
            make_df(spark, schemas.DEDUCTIONS, [defaults | row for row in rows])
        )

    return make_claims


@pytest.fixture
def shipments(spark):
    defaults = {**LISTING_KEY, "shipment_id": "S", "invoice_amount": 1000.0}

    def make_shipments(*rows):
        return stage_shipments(
            make_df(spark, schemas.SHIPMENTS, [defaults | row for row in rows])
        )

    return make_shipments


def test_promo_audit_counts_overlapping_rows_once_per_promotion(
    spark, claims, shipments
):
    promo_terms = [
        ("B", 1, 20, 0.05),
        ("B", 5, 10, 0.075),
        ("A", 10, 10, 0.075),
        ("C", 11, 30, 0.5),
    ]
    rows = [
        {
            **LISTING_KEY,
            "promo_id": promo_id,
            "promo_start_date": date(2024, 1, start_day),
            "promo_end_date": date(2024, 1, end_day),
            "agreed_allowance_pct": allowance,
        }
        for promo_id, start_day, end_day, allowance in promo_terms
    ]
    audit_df = promotions.promo_claim_audit(
        claims({}),
        shipments(
            {"appointment_dt": datetime(2024, 1, 10, 23, 59), "invoice_amount": 1000.2}
        ),
        make_df(spark, schemas.PROMOTIONS, rows),
    )
    columns = ("covering_promos", "best_promo_id", "allowed_amount", "excess_amount")
    assert values(audit_df, *columns) == [(2, "A", 75.02, 24.98)]


def test_double_billing_requires_distinct_id_and_matching_shipment(claims, shipments):
    claim_days = [("B", 1), ("B", 9), ("A", 4), ("A", 4), ("0", None)]
    rows = [
        {"deduction_id": key, "deduction_date": day and date(2024, 1, day)}
        for key, day in claim_days
    ]
    unmatched_rows = [row | {"shipment_id": "NO-REF"} for row in rows]
    double_billed_df = double_billed_claims(
        claims(*rows, *unmatched_rows), shipments({}, {})
    )
    assert sorted(
        values(double_billed_df, "deduction_id", "original_id", "days_after")
    ) == [
        ("0", "B", None),
        ("A", "B", 3),
    ]


def test_aging_buckets_claims_through_as_of_date(spark, claims):
    as_of = date(2024, 6, 30)
    rows = [
        {"deduction_date": as_of - timedelta(age)} for age in (-1, 0, 30, 30, 31, 366)
    ]
    empty_terms_df = make_df(spark, schemas.DISPUTE_TERMS, [])
    aging_df = disputes.open_claim_aging(claims(*rows, {}), empty_terms_df, as_of=as_of)
    assert dict(values(aging_df, "age_band", "open_claims")) == {
        "up to 30 days": 2,
        "up to 60 days": 1,
        "older": 1,
        "undated": 1,
    }


def test_accruals_for_recent_months_are_estimated_from_older_cohorts(claims, shipments):
    shipment_rows = [
        {"shipment_id": f"S{m}", "appointment_dt": datetime(2024, m, 5)}
        for m in (1, 2, 3)
    ]
    deductions = [("S1", 2, 30.0), ("S1", 3, 10.0), ("S2", 3, 50.0)]
    claim_rows = [
        {
            "shipment_id": shipment_id,
            "deduction_date": date(2024, month, 9),
            "deduction_amount": amount,
        }
        for shipment_id, month, amount in deductions
    ]
    accruals_df = accruals.deduction_accruals(
        claims(*claim_rows), shipments(*shipment_rows)
    ).orderBy("ship_month")
    assert values(accruals_df, "age_months", "taken_amount") == [
        (2, 40),
        (1, 50),
        (0, 0),
    ]
    assert values(accruals_df, "accrual_amount") == pytest.approx([0, 10, 10 + 80 / 2])


def test_clipping_detects_outlier_masked_by_larger_outlier(claims):
    amounts = [10.0] * 8 + [50.0, 5000.0]
    rows = [
        {"fiscal_quarter": str(n), "deduction_amount": x} for n, x in enumerate(amounts)
    ]
    baseline_df = trends.clipped_baselines(claims(*rows))
    assert values(baseline_df, *baseline_df.columns[2:]) == [(10, 8, 2, 10.0, 0.0)]


def test_detects_change_point_in_claim_rate(claims, shipments):
    rows = [{"fiscal_month": f"2024-0{month}"} for month in range(1, 10)]
    shifts_df = retailers.retailer_behavior_shifts(
        claims(*rows[5:]), shipments(*rows, *rows)
    )
    assert values(shifts_df, *shifts_df.columns) == [("R", 9, "2024-06", 0.0, 0.5)]


def test_month_without_shipments_does_not_reset_otif_miss_streak(spark, shipments):
    on_time_by_month = {"01": False, "03": None, "04": True, "05": False}
    rows = [
        {"fiscal_month": f"2024-{month}", "on_time": on_time, "delivered_in_full": True}
        for month, on_time in on_time_by_month.items()
    ]
    retailers_df = make_df(
        spark, schemas.RETAILERS, [{"retailer_id": "R", "otif_threshold": 1.0}]
    )
    compliance_df = retailers.retailer_otif_compliance(
        shipments(*rows), retailers_df
    ).orderBy("fiscal_month")
    assert values(compliance_df, "months_in_a_row") == [1, 2, 0, 1]


def deals(spark, *rows):
    defaults = {
        **LISTING_KEY,
        "promo_start_date": date(2024, 1, 10),
        "promo_end_date": date(2024, 1, 20),
    }
    return make_df(spark, schemas.PROMOTIONS, [defaults | row for row in rows])


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_promotion_allowances_include_start_and_end_dates(spark, claims, shipments):
    promotions_df = deals(
        spark,
        {"promo_id": "A", "agreed_allowance_pct": 0.25},
        {"promo_id": "B", "promo_end_date": date(2024, 1, 9)},
        {"promo_id": None},
    )
    shipments_df = shipments(
        *({"appointment_dt": datetime(2024, 1, day, 23)} for day in (9, 10, 20, 21))
    )
    claims_df = claims({"promo_id": "B"}, {"promo_id": "B", "retailer_id": "other"}, {})
    assert collect_sorted_tuples(
        promotions.promotion_allowances(promotions_df, shipments_df, claims_df)
    ) == [
        ("A", 0.25, 2, 2000, 500, 0, 0),
        ("B", None, 0, 0, None, 2, 200),
    ]


def test_promotional_claim_links_to_lowest_promo_id(spark, claims):
    promotions_df = deals(
        spark, *({"promo_id": promo_id} for promo_id in ("a", "P9", "P10", "P10", None))
    )
    claims_df = claims(
        {},
        {"deduction_id": "E", "reason_code": "DAMAGE"},
        {"deduction_id": "F", "sku_id": None},
    )
    linked_df = promotions.link_promotions(claims_df, promotions_df)
    assert collect_sorted_tuples(
        linked_df.select("deduction_id", "linked_promo_id", "candidates")
    ) == [
        ("D", "P10", 3),
        ("E", None, 0),
        ("F", None, 0),
    ]


def test_attribution_returns_only_mismatched_pairs(claims, shipments):
    claims_df = claims(
        {"invoice_amount": 1000.0}, {"deduction_id": "E", "shipment_id": "unknown"}
    )
    shipments_df = shipments({}, {"sku_id": None, "carrier_id": "C"})
    assert collect_sorted_tuples(attribute_to_shipment(claims_df, shipments_df)) == [
        ("D", "S", "R", None, None, "C", 1000, None, None, "sku_id,carrier_id")
    ]


def test_claim_financials_returns_only_discrepancies(claims):
    correct_row = {"invoice_amount": 3200.0, "deduction_pct": 0.0313}
    correct_row |= {"recovered_amount": 0.1, "net_loss": 99.9}
    claims_df = claims(
        correct_row,
        correct_row | {"deduction_id": "E", "deduction_pct": 0.0312},
        correct_row | {"deduction_id": "F", "invoice_amount": 0.0},
        {"deduction_id": "G", "recovered_amount": 130.0},
    )
    assert collect_sorted_tuples(claim_financials(claims_df)) == [
        ("E", 100, 99.9, 99.9, 0.0312, 0.0313),
        ("G", 100, 0, -30, None, None),
    ]


def test_orphan_keys_uses_exact_match_and_counts_nulls_separately(spark, tmp_path):
    for table_name in schemas.TABLES:
        add_parquet_file(tmp_path, table_name, [])
    foreign_keys = ["S", "s", "s", "S ", None]
    add_parquet_file(
        tmp_path, "fact_deductions", [{"shipment_id": key} for key in foreign_keys]
    )
    add_parquet_file(
        tmp_path, "fact_shipments", [{"shipment_id": key} for key in ("S", "S", None)]
    )
    rows = collect_sorted_tuples(audits.orphan_keys(spark, str(tmp_path)))
    assert len(rows) == 13
    assert ("fact_deductions", "shipment_id", 5, 1, 3, 2) in rows
    assert ("fact_shipments", "sku_id", 3, 3, 0, 0) in rows
    assert ("fact_promotions", "sku_id", 0, 0, 0, 0) in rows


def test_repeated_ids_distinguishes_exact_duplicates_from_conflicts(spark):
    rows = [
        {"promo_id": promo_id} for promo_id in ("A", "A", "B", "B", "C", None, None)
    ]
    promotions_df = deals(
        spark, *rows, {"promo_id": "B", "sku_id": None, "promo_type": ""}
    )
    assert collect_sorted_tuples(
        quality.repeated_ids({"fact_promotions": promotions_df})
    ) == [
        ("fact_promotions", "A", 2, 1, None),
        ("fact_promotions", "B", 3, 2, "sku_id,promo_type"),
    ]


def test_group_without_disputes_falls_back_to_overall_recovery_rate(claims):
    claims_df = claims(
        {},
        {},
        {"is_disputed": True, "recovered_amount": 75.0},
        {"is_disputed": None},
        {"retailer_id": None},
        {"retailer_id": "X", "is_disputed": True, "recovered_amount": 25.0},
        {
            "retailer_id": "X",
            "is_disputed": True,
            "recovered_amount": 99.0,
            "is_valid": True,
        },
    )
    assert collect_sorted_tuples(
        disputes.recovery_opportunity(claims_df).drop("reason_code")
    ) == [
        ("R", 2, 200, 0.75, "own", 150),
        (None, 1, 100, 0.5, "overall", 50),
    ]


def test_rolling_totals_exclude_claims_after_28_days(claims):
    first_row, last_row = ({"deduction_date": date(2024, 1, day)} for day in (1, 30))
    claims_df = claims(first_row, first_row | {"is_valid": None}, last_row, {})
    metrics_by_day = {
        row[1].day: row[2:]
        for row in collect_sorted_tuples(trends.rolling_deductions(claims_df))
    }
    assert len(metrics_by_day) == 30
    assert [metrics_by_day[day] for day in (1, 28, 29, 30)] == [
        (2, 200, 2, 200, 50),
        (0, 0, 2, 200, 50),
        (0, 0, 0, 0, None),
        (1, 100, 1, 100, 100),
    ]


def test_trailing_anomalies_scores_against_prior_months_only(claims):
    # The first six months have a mean of 100 and a standard deviation of 20.
    amounts = [70.0, 130.0, 90.0, 110.0, 100.0, 100.0, 145.0]
    monthly_amounts = enumerate(amounts, 1)
    claims_df = claims(
        *(
            {"fiscal_month": f"2024-0{n}", "deduction_amount": a}
            for n, a in monthly_amounts
        )
    )
    scored_df = trends.trailing_anomalies(claims_df).orderBy("fiscal_month")
    actual = values(
        scored_df,
        "history_months",
        "count_zscore",
        "amount_zscore",
        "anomaly_direction",
    )
    assert actual == [
        *((n, None, None, "normal") for n in range(6)),
        (6, 0, 2.25, "spike"),
    ]


def test_lift_counts_each_known_shipment_once(claims, shipments):
    shipment_reasons = [
        ("1", "A"),
        ("1", "a "),
        ("1", "B"),
        ("2", "A"),
        ("3", "C"),
        ("9", "A"),
        ("9", "C"),
    ]
    claims_df = claims(
        *({"shipment_id": key, "reason_code": code} for key, code in shipment_reasons)
    )
    shipments_df = shipments(*({"shipment_id": key} for key in "112345"))
    assert collect_sorted_tuples(
        leakage.reason_cooccurrence(claims_df, shipments_df)
    ) == [("A", "B", 2, 1, 1, 2.5)]


def test_single_outlier_date_does_not_affect_aging_or_accruals(
    spark, claims, shipments
):
    terms_df = make_df(
        spark, schemas.DISPUTE_TERMS, [{"retailer_id": "R", "dispute_window_days": 5}]
    )
    base_rows = [
        {"deduction_id": f"D{day}", "deduction_date": date(2024, 3, day)}
        for day in (1, 4, 9)
    ]
    shipments_df = shipments(
        {"appointment_dt": datetime(2024, 1, 5)},
        {"shipment_id": "T", "appointment_dt": datetime(2024, 3, 5)},
    )
    for claims_df in (
        claims(*base_rows),
        claims(*base_rows, {"deduction_date": date(2062, 3, 9)}),
    ):
        aging_df = disputes.open_claim_aging(claims_df, terms_df)
        assert values(
            aging_df, "age_band", "urgent_amount", "lapsed_amount", "as_of"
        ) == [("up to 30 days", 200, 100, date(2024, 3, 9))]
        accruals_df = accruals.deduction_accruals(claims_df, shipments_df).orderBy(
            "ship_month"
        )
        assert values(accruals_df, "accrual_amount") == [0, 300]
    assert values(
        disputes.open_claim_aging(claims_df, terms_df, date(2024, 3, 4)), "open_claims"
    ) == [2]


@pytest.mark.parametrize(("amount", "whole"), [(0.4999996, 0), (1e19, 1e19)])
def test_marts_round_high_precision_and_large_amounts_only_once(
    spark, tmp_path, amount, whole
):
    row = {"warehouse_id": "W", "fiscal_quarter": "FY2024Q1", "invoice_amount": 1.0}
    for table_name in SOURCE_TABLES:
        add_parquet_file(
            tmp_path,
            table_name,
            [row | {"deduction_amount": amount}] if "fact" in table_name else [],
        )
    for mart in MARTS:
        (actual,) = collect_rows(mart.from_raw(spark, str(tmp_path)))
        is_unrounded = mart.amount_column == "total_amount"
        assert actual[mart.amount_column] == (amount if is_unrounded else whole)
        assert actual.get("avg_deduction", whole) == whole


def test_auto_dispute_backtest_uses_prior_days_only(claims):
    outcomes = [
        (1, False),
        (1, False),
        (1, True),
        (2, False),
        (3, True),
        (3, False),
        (4, False),
    ]
    claims_df = claims(
        *({"deduction_date": date(2024, 1, d), "is_valid": v} for d, v in outcomes), {}
    )
    # Before day 3, three of four claims were invalid. Before day 4, only four of six were.
    assert collect_sorted_tuples(
        backtest.auto_dispute_backtest(claims_df, min_history=4)
    ) == [("R", "PROMO-DISCREP", 8, 2, 200, 100, 100, 100, 500, date(2024, 1, 3))]


def test_penalty_is_flagged_only_above_rounded_limit(spark, claims):
    retailer_row = {"retailer_id": "R", "deduction_aggressiveness": "high"}
    retailers_df = make_df(spark, schemas.RETAILERS, [retailer_row])
    # The limit is 1.3% of 5.00 = 0.065, which rounds to 0.07.
    penalty_row = {"reason_code": "EDI-ERROR", "invoice_amount": 5.0}
    claims_df = claims(
        penalty_row | {"deduction_amount": 0.07},
        penalty_row | {"deduction_amount": 0.93},
        penalty_row | {"invoice_amount": 0.0},
        penalty_row | {"retailer_id": "X"},
    )
    assert collect_sorted_tuples(
        penalties.penalty_rate_audit(claims_df, retailers_df)
    ) == [
        ("R", "EDI-ERROR", 0.013, 3, 2, 0.1, 1, 0.86),
        ("X", "EDI-ERROR", None, 1, 0, None, 0, 0),
    ]


def test_revision_reverses_prior_entries_under_previous_retailer(spark):
    claim = {"deduction_id": "D", "retailer_id": "R", "deduction_amount": 10.005}
    deductions_df = make_df(
        spark, schemas.DEDUCTIONS, [claim | {"deduction_date": date(2024, 1, 9)}] * 2
    )
    reassignment = claim | {
        "revision_id": 2,
        "revised_at": datetime(2024, 2, 1),
        "retailer_id": "S",
    }
    recovery = reassignment | {
        "revision_id": 1,
        "revised_at": datetime(2024, 3, 1),
        "recovered_amount": 4,
    }
    revisions_df = make_df(
        spark,
        schemas.REVISIONS,
        [reassignment, reassignment, recovery, {"revision_id": 3}],
    )
    assert collect_sorted_tuples(
        ledger.balance_rollforward(ledger.claim_ledger(deductions_df, revisions_df))
    ) == [
        ("R", date(2024, 1, 1), 0, 20.02, 0, 0, 20.02),
        ("R", date(2024, 2, 1), 20.02, 0, -20.02, 0, 0),
        ("S", date(2024, 2, 1), 0, 0, 10.01, 0, 10.01),
        ("S", date(2024, 3, 1), 10.01, 0, 0, 4, 6.01),
    ]
