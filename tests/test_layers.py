"""Tests for interrupting and resuming the layered build."""

import shutil

import pytest

from claimlens.plans import queries
from tests.support import add_parquet_file, values


def test_changed_input_triggers_rebuild(spark, empty_dir, tmp_path):
    def build_and_count_rows(data_dir) -> list[int]:
        report = queries.layered_build(spark, str(data_dir), str(tmp_path / "out"))
        return values(
            report.filter("model IN ('stage_deductions', 'executive_kpis')"),
            "row_count",
        )

    input_dir = shutil.copytree(empty_dir, tmp_path / "in")
    assert build_and_count_rows(input_dir) == [0, 0]
    add_parquet_file(
        input_dir, "fact_deductions", [{"deduction_id": "D", "deduction_amount": 1.0}]
    )
    assert build_and_count_rows(input_dir) == [1, 1]
