"""Test the command-line interface."""

import inspect
from datetime import date

import pytest

from claimlens import catalog
from claimlens.cli import build_parser, main
from claimlens.sources import schemas
from claimlens.sources.csv_files import read_csv
from tests.support import values

pytestmark = pytest.mark.usefixtures("spark")


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    for name, query in catalog.queries().items():
        assert name in help_text
        assert list(inspect.signature(query).parameters)[:2] == ["spark", "data_dir"]


def test_option_types_match_defaults():
    parse = build_parser().parse_args
    assert parse(
        ["predict_dispute_win", "in", "--cutoff", "2024-01-05"]
    ).cutoff == date(2024, 1, 5)
    assert parse(["metric_trend", "in", "--metrics", "a", "b"]).metrics == ["a", "b"]
    assert parse(["materialize_marts", "in", "--staged"]).staged is True


def test_query_applies_options_and_saves_result(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "top")
    main(
        ["top_retailers", odd_dir, "--k", "5", "--save", output_path, "--format", "csv"]
    )
    assert values(read_csv(spark, output_path), "place") == [1, 2, 3, 4, 5]


def test_report_and_dashboard_read_materialized_marts(odd_dir, tmp_path, capsys):
    main(["materialize_marts", odd_dir, "--output-dir", str(tmp_path)])
    assert "exec_kpis" in capsys.readouterr().out
    main(["report", str(tmp_path)])
    assert "Fastest-growing reasons" in capsys.readouterr().out
    main(["dashboard", str(tmp_path), "--reason-code", "DAMAGE", "--no-only-anomalies"])
    reason_section = (
        capsys.readouterr().out.split("Chosen reason")[1].split("Anomalies")[0]
    )
    assert "DAMAGE" in reason_section and "OTIF" not in reason_section


def test_ingest_reports_rejected_rows(tmp_path, capsys):
    # The date is deliberately invalid.
    csv_text = ",".join(schemas.PROMOTIONS.names) + "\nP1,,,,2024-13-40,,\n"
    (tmp_path / "deals.csv").write_text(csv_text)
    main(["ingest", "fact_promotions", str(tmp_path), str(tmp_path / "table")])
    assert "unreadable promo_start_date" in capsys.readouterr().out


def test_missing_directory_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="no mart folder"):
        main(["report", str(tmp_path / "absent")])
