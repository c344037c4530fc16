"""Test the staging transformations that clean the raw fact tables."""

from datetime import UTC, date, datetime

import pytest

from claimlens.models import queries, staging
from claimlens.sources import schemas
from tests.support import make_df, collect_rows, run_reference_query, values


def staged(spark, column, raw_values):
    rows = [
        {"deduction_id": "D", "deduction_amount": 1.0, column: value}
        for value in raw_values
    ]
    return values(
        staging.stage_deductions(make_df(spark, schemas.DEDUCTIONS, rows)), column
    )


def test_filter_requires_id_and_positive_unrounded_amount(spark):
    assert staged(spark, "deduction_amount", [None, 0.0, -5.0, 0.004, 1.005]) == [
        0.0,
        1.01,
    ]
    assert staged(spark, "deduction_id", [None, "D", "D"]) == ["D", "D"]


def test_code_normalization_trims_spaces_but_not_tabs(spark):
    codes = [" otif-late ", "Damage\N{NO-BREAK SPACE}", "DAMAGE\t", None]
    assert staged(spark, "reason_code", codes) == [
        "OTIF-LATE",
        "DAMAGE",
        "DAMAGE\t",
        None,
    ]


def test_resolution_days_round_half_to_even(spark):
    assert staged(spark, "resolution_days", [14.5, 15.5, 2.7, None]) == [
        14,
        16,
        3,
        None,
    ]


def test_string_columns_are_cast_to_target_types(spark):
    string_schema = schemas.build_schema(
        **dict.fromkeys(schemas.SHIPMENTS.names, schemas.STRING)
    )
    raw_row = {
        "shipment_id": "S",
        "appointment_dt": "2024-05-31",
        "arrival_dt": "2024-05-31 01:30:59",
        "cases_ordered": "52.0",
        "cases_received": "54",
        "on_time": "False",
    }
    loaded_at = datetime(2026, 1, 1, tzinfo=UTC)
    (row,) = collect_rows(
        staging.stage_shipments(make_df(spark, string_schema, [raw_row]), loaded_at)
    )
    assert (row["minutes_late"], row["shortage_cases"], row["on_time"]) == (
        90,
        -2,
        False,
    )
    assert (row["ship_quarter_start"], row["_loaded_at"]) == (
        date(2024, 4, 1),
        loaded_at,
    )


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="net_loss, promo_id"):
        staging.stage_deductions(
            make_df(spark, schemas.DEDUCTIONS, []).drop("promo_id", "net_loss")
        )


def test_preview_shows_raw_rows_unchanged(spark, odd_dir):
    preview = collect_rows(queries.preview_deductions(spark, odd_dir))
    source_rows = run_reference_query(odd_dir, "csv_sink")
    assert len(preview) == 10
    assert all(preview.count(row) <= source_rows.count(row) for row in preview)
