"""Tests for fitted models: holdout accuracy, data leakage and agreement with direct solutions."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.learning import (
    classifier,
    effects,
    forecast,
    outliers,
    predictions,
    queries,
    segments,
)
from claimlens.marts.definitions import SOURCE_TABLES
from claimlens.models.dataset import Dataset
from claimlens.plans.publish import materialize_marts
from claimlens.sources import schemas
from tests.support import make_df, collect_rows, run_reference_query, values

CUTOFF = predictions.CUTOFF


def is_before_cutoff(day) -> bool:
    return day is not None and date(day.year, day.month, day.day) < CUTOFF


def validity_split(folder):
    claims = run_reference_query(folder, "staged_claims")
    for claim in claims:
        is_train = (
            is_before_cutoff(claim["deduction_date"]) and claim["is_valid"] is not None
        )
        yield is_train, claim["deduction_id"], claim["is_valid"]


def win_split(folder):
    for claim in run_reference_query(folder, "staged_claims"):
        day = claim["deduction_date"]
        disputed = claim["is_disputed"]
        if day and (disputed or (claim["is_invalid"] and not is_before_cutoff(day))):
            won = claim["recovered_amount"] > 0 if disputed else None
            yield is_before_cutoff(day), claim["deduction_id"], won


def shipment_split(folder):
    claimed_ids = {
        claim["shipment_id"] for claim in run_reference_query(folder, "staged_claims")
    }
    for row in run_reference_query(folder, "staged_shipments"):
        if row["appointment_dt"]:
            yield is_before_cutoff(row["appointment_dt"]), row["shipment_id"], row[
                "shipment_id"
            ] in claimed_ids


# Per model: query, split yielding (is_train, id, label), max error relative to a constant baseline.
PREDICTION_CASES = {
    "validity": (queries.predict_claim_validity, validity_split, 0.8),
    "win": (queries.predict_dispute_win, win_split, 0.92),
    "shipment": (queries.predict_shipment_deductions, shipment_split, 0.96),
}


@pytest.mark.parametrize(
    ("predict", "outcome", "altered"),
    [
        (predictions.predict_claim_validity, "is_valid", "NOT is_valid"),
        (
            predictions.predict_dispute_win,
            "recovered_amount",
            "1 - sign(recovered_amount)",
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_model(
    spark, odd_dir, predict, outcome, altered
):
    data = Dataset(spark, odd_dir)
    flipped = F.expr(f"if(deduction_date >= DATE '{CUTOFF}', {altered}, {outcome})")
    baseline, perturbed = (
        sorted(
            row[-1] for row in predict(claims, data.shipments, data.retailers).collect()
        )
        for claims in (data.claims, data.claims.withColumn(outcome, flipped))
    )
    assert perturbed == pytest.approx(baseline, abs=1e-6)


def test_claims_on_scored_shipments_do_not_leak_into_model(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    scored = data.shipments.filter(f"date(appointment_dt) >= DATE '{CUTOFF}'")
    baseline, perturbed = (
        predictions.predict_shipment_deductions(data.shipments, claims, data.retailers)
        for claims in (
            data.claims,
            data.claims.join(scored, "shipment_id", "left_anti"),
        )
    )
    probability_col = "claim_probability"
    assert sorted(values(perturbed, probability_col)) == sorted(
        values(baseline, probability_col)
    )


def test_empty_training_set_predicts_uniform_prior(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    scored = predictions.predict_dispute_win(
        data.claims, data.shipments, data.retailers, cutoff=date(2000, 1, 1)
    )
    assert set(values(scored, "win_probability")) == {0.5}


def test_high_cardinality_effects_satisfy_ridge_equations(spark):
    sizes = {"retailer": 4_000, "warehouse": 1_500, "carrier": 3, "sku": 700}
    id_exprs = [
        f"string(pmod(xxhash64(id, {n}), {n})) AS {factor}_id"
        for factor, n in sizes.items()
    ]
    shipments = spark.range(20_000).selectExpr("string(id) AS shipment_id", *id_exprs)
    amount_expr = (
        "double(int(retailer_id) % 90 + 20 * int(carrier_id) + int(shipment_id) % 7)"
    )
    claims = shipments.withColumn("deduction_amount", F.expr(amount_expr))
    effects_df = effects.leakage_driver_effects(shipments, claims)
    adjusted = {row[:2]: row[-1] for row in effects_df.collect()}
    assert len(adjusted) > 6_000

    intercept, *other_means = (
        fmean(v for (f, _), v in adjusted.items() if f == name) for name in sizes
    )
    assert other_means == pytest.approx([intercept] * 3, abs=1e-9)
    residuals = defaultdict(float)
    for row in collect_rows(claims):
        levels = [(factor, row[f"{factor}_id"]) for factor in sizes]
        fitted = intercept + sum(adjusted[level] - intercept for level in levels)
        for level in levels:
            residuals[level] += row["deduction_amount"] - fitted
    assert residuals == pytest.approx(
        {k: 10 * (v - intercept) for k, v in adjusted.items()}, abs=1e-5
    )


def test_scoring_works_in_reused_spark_session(spark, empty_dir, tmp_path):
    Dataset(spark, empty_dir).export_csv(SOURCE_TABLES, str(tmp_path))
    materialize_marts(spark, str(tmp_path), str(tmp_path / "marts"))
    assert collect_rows(queries.predict_claim_validity(spark, empty_dir)) == []


def test_fit_raises_on_non_convergence(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    with pytest.raises(RuntimeError, match="did not converge"):
        effects.leakage_driver_effects(data.shipments, data.claims, max_iterations=1)
    labeled_df = data.claims.dropna(subset="is_valid")
    with pytest.raises(RuntimeError, match="did not converge"):
        classifier.fit(
            labeled_df, ["reason_code"], "is_valid", "deduction_id", max_iterations=2
        )


def run_on_quarterly_series(spark, **series):
    quarters = [
        f"FY{year}Q{number}" for year in range(2020, 2025) for number in (1, 2, 3, 4)
    ]
    rows = [
        {"retailer_id": name, "fiscal_quarter": quarter, "deduction_amount": amount}
        for name, amounts in series.items()
        for quarter, amount in zip(quarters, amounts)
        if amount is not None
    ]
    result = forecast.forecast_deductions(
        make_df(spark, schemas.DEDUCTIONS, rows)
    ).collect()
    return {row[:2]: row[2:] for row in result}


def test_forecast_captures_seasonality_and_trend(spark):
    amounts = [100.0 * season * 2**year for year in range(4) for season in (1, 1, 1, 3)]
    result = run_on_quarterly_series(
        spark, big=amounts, small=[amount / 4 for amount in amounts]
    )
    assert result["big", "backtest"] == ("FY2023Q4", 2400, pytest.approx(2400))
    assert result["small", "forecast"] == ("FY2024Q1", None, pytest.approx(1600 / 4))


def test_backtest_excludes_holdout_quarter_from_training(spark):
    result = run_on_quarterly_series(
        spark, old=[10.0, 10.0, 10.0], gone=[10.0, 10.0], new=[None, None, 900.0]
    )
    assert result["old", "backtest"] == ("FY2020Q3", 10, pytest.approx(10))
    assert result["gone", "backtest"] == ("FY2020Q3", 0, pytest.approx(10))
    assert result["new", "backtest"] == ("FY2020Q3", 900, 0)
    assert run_on_quarterly_series(spark, only=[5.0]) == {
        ("only", "backtest"): ("FY2020Q1", 5, 0),
        ("only", "forecast"): ("FY2020Q2", None, 5),
    }


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_segmentation_converges_to_compact_clusters(spark, request, folder):
    result = queries.segment_retailers(spark, request.getfixturevalue(folder))
    rows = collect_rows(result.orderBy("retailer_id"))
    profiles = np.array(
        [[row[name] for name in segments.SHARE_FEATURES] for row in rows]
    )
    labels = np.array([row["segment"] for row in rows])
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    assert profiles.sum(axis=1) == pytest.approx(1)

    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels - 1]
    assert assigned_distances == pytest.approx(distances.min(axis=1))
    assert (assigned_distances**2).sum() <= 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_identical_profiles_get_same_segment(spark):
    claims = [
        ("c", "DAMAGE"),
        ("a", None),
        ("b", "SHORT-SHIP"),
        ("d", "ODD"),
        (None, "OTIF-LATE"),
    ]
    rows = [{"retailer_id": retailer, "reason_code": code} for retailer, code in claims]
    result = segments.segment_retailers(make_df(spark, schemas.DEDUCTIONS, rows))
    assert dict(values(result, "retailer_id", "segment")) == {
        "a": 1,
        "b": 2,
        "c": 2,
        "d": 1,
    }


def test_injected_outliers_rank_first_and_report_anomalous_feature(spark, either_size):
    def make_claim(number, **overrides):
        defaults = {
            "deduction_id": f"D{number}",
            "shipment_id": "LATE",
            "retailer_id": "R",
            "reason_code": "OTIF-LATE",
            "deduction_date": date(2024, 1, 1) + timedelta(16 + number % 30),
            "deduction_amount": 100.0 + number % 90,
            "invoice_amount": 10_000.0,
            "is_valid": True,
        }
        return defaults | overrides

    injected = {
        "amount": make_claim(1000, deduction_amount=90_000.0, invoice_amount=9e6),
        "invoice_share": make_claim(1001, invoice_amount=90.0),
        "timing": make_claim(1002, deduction_date=date(2023, 6, 1)),
        "reason": make_claim(1003, reason_code="PALLET-FEE"),
        "evidence": make_claim(1004, shipment_id="PUNCTUAL"),
    }
    duplicates = [injected["timing"]] * 200
    claims = [
        *map(make_claim, range(400)),
        *injected.values(),
        *duplicates,
        make_claim(400, invoice_amount=None),
    ]
    shipment_defaults = {
        "appointment_dt": datetime(2024, 1, 1),
        "dock_delay_hours": 0.0,
    }
    shipments = [
        shipment_defaults
        | {"shipment_id": shipment_id, "on_time": shipment_id == "PUNCTUAL"}
        for shipment_id in ("LATE", "LATE", "PUNCTUAL")
    ]
    ranking = outliers.unusual_claims(
        make_df(spark, schemas.DEDUCTIONS, claims),
        make_df(spark, schemas.SHIPMENTS, shipments),
        make_df(spark, schemas.RETAILERS, []),
    )
    rows = sorted(collect_rows(ranking), key=lambda row: row["place"])
    assert [row["place"] for row in rows] == list(range(1, 407))
    assert {row["oddest_aspect"]: row["deduction_id"] for row in rows[:5]} == {
        feature: row["deduction_id"] for feature, row in injected.items()
    }
