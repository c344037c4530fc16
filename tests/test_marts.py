"""Tests for mart edge cases, using inputs small enough to verify by hand."""

import pytest

from claimlens.marts import anomalies, executive, retailers
from claimlens.sources import schemas
from tests.support import make_df, values

QUARTERS = [f"FY{year}Q{quarter}" for year in (2024, 2025) for quarter in (1, 2, 3, 4)]
Q1, Q2, Q3 = QUARTERS[:3]


@pytest.fixture
def claims(spark):
    defaults = {
        "retailer_id": "R",
        "reason_code": "DAMAGE",
        "fiscal_quarter": Q1,
        "is_valid": True,
    }
    return lambda *rows: make_df(
        spark, schemas.DEDUCTIONS, [defaults | row for row in rows]
    )


@pytest.fixture
def shipments(spark):
    return lambda *rows: make_df(
        spark, schemas.SHIPMENTS, [{"fiscal_quarter": Q1} | r for r in rows]
    )


@pytest.fixture
def known_retailers(spark):
    return make_df(
        spark, schemas.RETAILERS, [{"retailer_id": "R", "retailer_name": "Corner Shop"}]
    )


def test_trend_uses_quarter_over_quarter_change(claims, shipments):
    gross = [1000.0, 1250.4, 900.0, 900.4]
    rows = [
        {"fiscal_quarter": q, "deduction_amount": amount}
        for q, amount in zip(QUARTERS, gross)
    ]
    kpis = executive.executive_kpis(claims(*rows), shipments()).orderBy(
        *executive.row_order()
    )
    assert values(kpis, "deduction_qoq_change") == [0, 250, -350, 0]
    assert values(kpis, "trend_direction") == ["better", "worse", "better", "better"]


def test_kpis_keep_only_claim_quarters_and_null_quarter_has_no_revenue(
    claims, shipments
):
    kpis = executive.executive_kpis(
        claims(
            *({"fiscal_quarter": q, "deduction_amount": 5.0} for q in (None, Q2, Q1))
        ),
        shipments(
            *({"fiscal_quarter": q, "invoice_amount": 100.0} for q in (None, Q1, Q3))
        ),
    ).orderBy(*executive.row_order())
    assert values(kpis, "fiscal_quarter", "total_shipments", "deduction_rate_pct") == [
        (Q1, 1, 5.0),
        (Q2, None, None),
        (None, None, None),
    ]


def test_gross_deductions_round_half_up(claims, shipments):
    rows = [{"deduction_amount": 0.05}] * 10
    assert values(
        executive.executive_kpis(claims(*rows), shipments()), "gross_deductions"
    ) == [1]


def test_retailer_rate_counts_invoice_once_per_claim(
    claims, shipments, known_retailers
):
    claims_df = claims(*[{"deduction_amount": 10.0, "invoice_amount": 1000.0}] * 2)
    kpis = executive.executive_kpis(claims_df, shipments({"invoice_amount": 1000.0}))
    scorecard = retailers.retailer_performance(claims_df, known_retailers)
    assert values(kpis, "deduction_rate_pct") == [2.0]
    assert values(scorecard, "deduction_rate_pct") == [1.0]


def test_unknown_retailers_are_grouped_into_one_row(claims, known_retailers):
    unmatched_df = claims(
        {"retailer_id": "X"}, {"retailer_id": "Y"}, {"retailer_id": None}
    )
    scorecard = retailers.retailer_performance(unmatched_df, known_retailers)
    assert values(
        scorecard,
        "retailer_name",
        "total_deductions",
        "invalid_deduction_amt",
        "leakage_score",
    ) == [(None, 3, None, 30.0)]


@pytest.mark.parametrize(
    ("counts", "score", "direction"),
    [
        ([1, 1, 1, 100], 1.5, "normal"),
        ([1, 1, 1, 1, 1, 10], 2.04, "spike"),
        ([10, 10, 10, 10, 10, 1], -2.04, "drop"),
        ([3, 3, 3], 0.0, "normal"),
        ([4], 0.0, "normal"),
    ],
)
def test_last_quarter_zscore_uses_full_series(
    claims, known_retailers, counts, score, direction
):
    rows = [
        {"fiscal_quarter": quarter, "deduction_amount": 0.1}
        for quarter, count in zip(QUARTERS, counts)
        for _ in range(count)
    ]
    mart = anomalies.deduction_anomalies(claims(*rows), known_retailers).orderBy(
        "fiscal_quarter"
    )
    last_row = values(mart, "count_zscore", "amount_zscore", "anomaly_direction")[-1]
    assert last_row == (score, score, direction)
