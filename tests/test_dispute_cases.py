"""Tests for the dispute case export, using synthetic claims and hand-computed results."""

import json
from datetime import date, datetime
from pathlib import Path

from claimlens.plans import queries
from tests.support import add_parquet_file, collect_rows


def claim(deduction_id: str, reason_code: str, amount: float, **overrides) -> dict:
    fields = {
        "deduction_id": deduction_id,
        "reason_code": reason_code,
        "deduction_amount": amount,
    }
    defaults = {
        "retailer_id": "R1",
        "shipment_id": "S1",
        "is_valid": False,
        "is_disputed": False,
    }
    return fields | defaults | overrides


def read_json_output(directory: Path) -> list[dict]:
    lines = (
        line
        for file in directory.glob("*.json")
        for line in file.read_text().splitlines()
    )
    return list(map(json.loads, lines))


def test_export_includes_claims_and_evidence_and_overwrites_on_rerun(spark, tmp_path):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "output"
    late_claim = claim("D2", "OTIF-LATE", 400.0, deduction_date=date(2025, 3, 1))
    claims = [
        late_claim,
        late_claim,
        claim("D10", "ASN-MISSING", 0.1),
        claim("D2", "DAMAGE", 0.2),
    ]
    claims += [claim("valid", "DAMAGE", 9.0, is_valid=True)]
    claims += [claim("unknown", "DAMAGE", 9.0, shipment_id="S2")]
    claims += [claim("nobody's", "DAMAGE", 9.0, retailer_id=None)]
    arrival = datetime(2025, 3, 9, 2, 0, 0, 7)
    shipment = {"shipment_id": "S1", "on_time": True, "arrival_dt": arrival}
    add_parquet_file(data_dir, "fact_deductions", claims)
    add_parquet_file(
        data_dir,
        "fact_shipments",
        [shipment, shipment, shipment | {"asn_submitted": True}],
    )

    (report,) = queries.export_dispute_cases(
        spark, str(data_dir), str(out_dir)
    ).collect()
    assert report == (
        "R1",
        "S1",
        3,
        400.3,
        "D10,D2",
        date(2025, 3, 1),
        "P2_medium",
        3,
        400.0,
    )
    (document,) = read_json_output(out_dir / "cases")
    assert (document["part"], document["parts"], len(document["claims"])) == (1, 1, 3)
    assert [
        (record["copies"], record["refutes"]) for record in document["evidence"]
    ] == [
        (2, ["OTIF-LATE"]),
        (1, ["OTIF-LATE", "ASN-MISSING"]),
    ]
    assert document["evidence"][0]["arrival_dt"] == "2025-03-09T02:00:00.000007"
    problems = {
        row["deduction_id"]: row["problem"]
        for row in read_json_output(out_dir / "set_aside")
    }
    assert problems == {"unknown": "no shipment", "nobody's": "no retailer"}

    add_parquet_file(data_dir, "fact_shipments", [{"shipment_id": "S2"}])
    report = collect_rows(
        queries.export_dispute_cases(spark, str(data_dir), str(out_dir), list_ids=False)
    )
    assert len(report) == 2 and "deduction_ids" not in report[0]
    assert sorted(
        case["shipment_id"] for case in read_json_output(out_dir / "cases")
    ) == ["S1", "S2"]
    assert len(read_json_output(out_dir / "set_aside")) == 1
