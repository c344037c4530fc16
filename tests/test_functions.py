"""Tests for arithmetic, period and business rule expressions on synthetic rows."""

import random
import sys
import unicodedata
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from claimlens.functions import exact, periods, rules, scores, text
from tests.support import make_df, values


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, schema, *rows):
        names = [field.split()[0] for field in schema.split(", ")]
        df = make_df(spark, schema, [dict(zip(names, row)) for row in rows])
        return values(df.select(column.alias("result")), "result")

    return evaluate_column


def half_up(value: Decimal, places: int) -> float:
    return float(value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_are_exact_regardless_of_partitioning(spark, partitions):
    rng = random.Random(1)
    raw = [Decimal(rng.randrange(-(10**13), 10**14)).scaleb(-6) for _ in range(5_000)]
    money = [Decimal(rng.randrange(-(10**9), 10**10)).scaleb(-2) for _ in raw]
    rows = [{"raw": float(a), "money": float(b)} for a, b in zip(raw, money)]
    df = make_df(spark, "raw double, money double", rows).repartition(partitions)
    totals = df.agg(exact.exact_sum("raw"), exact.money_sum("money", times="3")).first()
    assert tuple(totals) == (sum(raw), float(3 * sum(money)))


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_are_exact_for_high_precision_and_large_values(spark, partitions):
    rng = random.Random(2)
    raw = [rng.choice([-1, 1]) * 10 ** rng.uniform(-1, 15) for _ in range(3_000)]
    raw += [0.4999996, 0.49999999999999994, 1e-17, 1e19, 12.5]
    df = make_df(spark, "raw double", [{"raw": value} for value in raw]).repartition(
        partitions
    )
    with localcontext(prec=50):
        assert df.agg(exact.exact_sum("raw")).first()[0] == sum(
            Decimal(repr(x)) for x in raw
        )


def test_ratio_handles_high_precision_and_large_values(evaluate):
    pairs = [
        (0.4999996, 1),
        (0.49999999999999994, 1),
        (1e19, 1),
        (2.5e18, 1e18),
        (1, 1e-17),
    ]
    assert evaluate(exact.ratio("a", "b", 0), "a double, b double", *pairs) == [
        0,
        0,
        1e19,
        3,
        1e17,
    ]


def test_rounded_share_uses_exact_product(evaluate):
    pairs = [
        (1.0, 0.004999999999999999),
        (10.1, 0.05),
        (0.01, 12.5),
        (1e19, 0.5),
        (None, 0.5),
    ]
    shares = evaluate(exact.rounded_share("a", "b"), "a double, b double", *pairs)
    assert shares == [0, 0.51, 0.13, 5e18, None]


def test_conditional_aggregates_with_no_matching_values(spark):
    df = make_df(spark, "x double, keep boolean", [{"x": 1.0}, {"keep": True}])
    totals = df.agg(
        exact.exact_sum("x", where="keep"),
        exact.money_sum("x", where="keep"),
        exact.count_where("NOT keep"),
    )
    assert tuple(totals.first()) == (None, 0.0, 0)


@pytest.mark.parametrize("places", [0, 2, 4])
def test_ties_round_away_from_zero(evaluate, places):
    ties = [Decimal(10 * k + 5).scaleb(-places - 1) for k in range(-2_000, 20_000)]
    result = evaluate(
        exact.round_half_up("x", places), "x double", *([float(tie)] for tie in ties)
    )
    assert result == [half_up(tie, places) for tie in ties]


def test_percent_rounds_exact_quotient(evaluate):
    pairs = [(a, b) for a in range(-40, 200) for b in (-16, 3, 16, 80, 400, 2000)]
    pairs.append((8_124_999_999_999_999, 10**16))
    result = evaluate(exact.percent("a", "b", 1), "a long, b long", *pairs)
    assert result == [half_up(Decimal(100 * a) / b, 1) for a, b in pairs]


@pytest.mark.parametrize("places", [None, 1])
def test_percent_is_null_for_zero_denominator_or_null_input(evaluate, places):
    rate = exact.percent("a", "b", places)
    assert evaluate(rate, "a long, b long", (1, 0), (1, None), (None, 1)) == [None] * 3


def test_space_separators_match_unicode_zs_category():
    characters = map(chr, range(sys.maxunicode))
    assert list(text.SPACE_SEPARATORS) == [
        c for c in characters if unicodedata.category(c) == "Zs"
    ]


def test_format_doubles_avoids_scientific_notation_when_lossless(spark):
    numbers = [25e6, -12345678.91, 0.0004, 0.0, 12.5, None, 1e300, 1e-30]
    formatted_df = text.format_doubles(
        make_df(spark, "x double", [{"x": x} for x in numbers])
    )
    expected = [
        "25000000.0",
        "-12345678.91",
        "0.0004",
        "0.0",
        "12.5",
        None,
        "1.0E300",
        "1.0E-30",
    ]
    assert values(formatted_df, "x") == expected


def test_minutes_between_counts_wall_clock_minute_boundaries(evaluate):
    assert evaluate(
        periods.minutes_between("a", "b"),
        "a timestamp_ntz, b timestamp_ntz",
        (datetime(2024, 1, 1, 0, 0, 50), datetime(2024, 1, 1, 0, 1, 10)),
        (datetime(2024, 1, 1), datetime(2023, 12, 31, 23, 59, 59)),
        (datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 2, 30)),
        (None, datetime(2024, 1, 1)),
    ) == [1, -1, 60, None]


def test_weeks_start_on_monday(evaluate):
    days = [[date(2024, 12, 29)], [date(2024, 12, 30)], [date(2025, 1, 1)]]
    starts = evaluate(periods.period_start("day", "week"), "day date", *days)
    assert starts == [date(2024, 12, 23), date(2024, 12, 30), date(2024, 12, 30)]


def test_quarter_number_parses_only_well_formed_labels(evaluate):
    labels = ["FY2024Q4", "FY2025Q1", "FY2025Q5", "FY2025Q1\n", "next year", None]
    numbers = evaluate(periods.quarter_number("q"), "q string", *([q] for q in labels))
    assert numbers == [8099, 8100, None, None, None, None]
    assert evaluate(periods.quarter_label("n"), "n int", [8099], [8100]) == labels[:2]


def test_retailer_caused_applies_two_hour_dock_delay_threshold(evaluate):
    assert evaluate(
        rules.retailer_caused(),
        "is_valid boolean, reason_code string, dock_delay_hours double",
        (False, "OTIF-LATE", 1.99),
        (False, "OTIF-LATE", 2.0),
        (False, "OTIF-LATE", None),
        (None, "OTIF-LATE", 3.0),
        (False, "EDI-ERROR", None),
        (False, "DAMAGE", 3.0),
    ) == [False, True, False, False, True, False]


def test_supplier_caused_requires_valid_claim(evaluate):
    rows = [(True, "SHORT-SHIP"), (None, "SHORT-SHIP"), (True, "DAMAGE"), (True, None)]
    result = evaluate(
        rules.supplier_caused(), "is_valid boolean, reason_code string", *rows
    )
    assert result == [True, False, False, False]


def test_dispute_outcomes(evaluate):
    assert evaluate(
        rules.dispute_outcome(),
        "is_disputed boolean, is_valid boolean, recovered_amount double",
        (True, True, 0.01),
        (True, False, None),
        (True, False, -1.0),
        (False, False, 5.0),
        (None, False, 0.0),
    ) == ["won", "lost", "accepted", "not_disputed", "accepted"]


def test_dispute_priorities(evaluate):
    rows = [(False, amount) for amount in (399.99, 400.0, 999.99, 1000.0)] + [
        (True, 5000.0)
    ]
    result = evaluate(
        rules.dispute_priority(), "is_valid boolean, deduction_amount double", *rows
    )
    assert result == ["P3_low", "P2_medium", "P2_medium", "P1_high", None]


def test_late_claim_is_refuted_by_on_time_arrival_or_dock_delay(evaluate):
    rows = [
        ("OTIF-LATE", False, 1.99),
        ("OTIF-LATE", False, 2.0),
        ("OTIF-LATE", True, None),
        ("OTIF-LATE", None, 2.0),
        ("OTIF-LATE", None, 1.0),
        ("DAMAGE", False, 0.0),
    ]
    schema = (
        "reason_code string, on_time boolean, dock_delay_hours double, delivered_in_full boolean, "
        "asn_submitted boolean, label_compliant boolean, fill_rate double"
    )
    result = evaluate(rules.evidence_valid(), schema, *rows)
    assert result == [True, False, False, False, None, None]


def test_leakage_score(evaluate):
    schema = (
        "deduction_rate_pct double, recovery_rate_pct double, invalid_rate_pct double"
    )
    rows = [(3.59, 26.2, 88.5), (None, None, 0.0), (0.0, 100.0, 1.5)]
    assert evaluate(rules.leakage_score(), schema, *rows) == [50.1, 30.0, 0.5]


def test_zscore_rounding_tolerates_floating_point_error(evaluate):
    score = scores.zscore(F.col("distance"), F.col("spread"))
    rows = [(1.1249999999999998, 1.0), (1.1249, 1.0), (5.0, 0.0), (5.0, None)]
    assert evaluate(score, "distance double, spread double", *rows) == [
        1.13,
        1.12,
        0.0,
        0.0,
    ]


def test_spike_takes_precedence_over_drop(evaluate):
    rows = [(2.1, -2.5), (0.0, -2.0), (1.99, -1.99), (None, None)]
    result = evaluate(
        scores.anomaly_direction(), "count_zscore double, amount_zscore double", *rows
    )
    assert result == ["spike", "drop", "normal", "normal"]
