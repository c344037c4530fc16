"""Generate a small test dataset with synthetic data quality issues and edge cases."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from claimlens.sources import schemas
from tests.support import add_parquet_file, read_table_rows

EDGE_CASE_TEXTS = [
    'a "quoted", split\nnote',
    "back\\slash\\",
    "  padded\N{NO-BREAK SPACE}",
    "tab\t",
    "two\r\nlines\rmore",
    "#not a comment",
    "null",
    "破損 \N{PACKAGE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    'long, "text" ' * 450,
]

HOT_LISTING_KEY = {"retailer_id": "RT-117", "sku_id": "IT-40001"}
FILES_PER_TABLE = 3


def write(source_dir: Path, output_dir: Path) -> None:
    """Copy the tables in ``source_dir``, injecting nulls, duplicates, key skew and edge values."""
    rng = random.Random(7)
    tables = {name: read_table_rows(source_dir, name) for name in schemas.TABLES}
    # Rows sharing a revision ID must stay identical, so deduplicate, mutate, then add duplicates.
    revisions_by_id = {row["revision_id"]: row for row in tables["deduction_revisions"]}
    tables["deduction_revisions"] = list(revisions_by_id.values())
    _inject_key_skew(tables, rng)
    _add_edge_values(tables, rng)
    for name, rows in tables.items():
        if not name.endswith("_csv"):
            skip_first_column = not name.startswith("fact_")
            _inject_nulls(rows, schemas.TABLES[name].names[skip_first_column:], rng)
        if name.startswith("fact_") or name == "deduction_revisions":
            rows += rng.sample(rows, len(rows) // 20) + [rows[len(rows) // 2]] * 40
        rng.shuffle(rows)
        for part in range(FILES_PER_TABLE):
            add_parquet_file(output_dir, name, rows[part::FILES_PER_TABLE])


def _inject_nulls(rows: list[dict], columns: list[str], rng: random.Random) -> None:
    for row in rows:
        row.update({name: None for name in columns if rng.random() < 0.03})


def _inject_key_skew(tables: dict[str, list[dict]], rng: random.Random) -> None:
    """Skew the fact tables toward one listing, and skew shipment IDs on one or both join sides."""
    claims = tables["fact_deductions"]
    shipments = tables["fact_shipments"]
    for rows in (claims, shipments, tables["fact_promotions"]):
        for row in rows[::3]:
            row.update(HOT_LISTING_KEY)
    for row in claims[::6]:
        row["reason_code"] = "PROMO-DISCREP"
    for row in claims[::5]:
        row["shipment_id"] = rng.choice(
            ["NO-REF", "HOT-BOTH", shipments[1]["shipment_id"]]
        )
        row["deduction_amount"] = rng.choice([250.0, 400.0, 1000.0])
    for row in shipments[::20]:
        row["shipment_id"] = rng.choice(["HOT-BOTH", claims[1]["shipment_id"]])
    for row in tables["deduction_revisions"][::3]:
        row["deduction_id"] = claims[2]["deduction_id"]
    for row in tables["fact_promotions"][::6]:
        row["promo_id"] = rng.choice(["OVERLAP-1", "OVERLAP-2"])
        row["promo_start_date"] = date(2024, 1, 1) + timedelta(rng.randrange(400))
        row["promo_end_date"] = row["promo_start_date"] + timedelta(
            rng.randrange(-5, 200)
        )


def _add_edge_values(tables: dict[str, list[dict]], rng: random.Random) -> None:
    edge_values = {
        "fact_deductions": {
            "deduction_amount": [
                0.003,
                0.005,
                1.005,
                2.675,
                0.0,
                -12.5,
                399.995,
                1234567890.125,
            ],
            "invoice_amount": [0.0, 0.004, -80.0],
            "recovered_amount": [-0.005, -0.004, 0.004],
            "resolution_days": [14.5, 15.5],
            "reason_description": EDGE_CASE_TEXTS,
            "reason_code": EDGE_CASE_TEXTS[:-1] + [" "],
            "fiscal_quarter": [
                "FY2019Q4",
                "fy2024q1",
                "FY2024Q5",
                "FY2024Q1\n",
                "2024/Q1",
            ],
            "deduction_date": [date(2022, 12, 31), date(2024, 2, 29)],
        },
        "fact_shipments": {
            # The first timestamp in each list falls in the New York daylight saving time gap.
            "appointment_dt": [
                datetime(2024, 3, 10, 2, 30, 50),
                datetime(1969, 12, 31, 23, 59, 1),
            ],
            "arrival_dt": [
                datetime(2024, 3, 10, 2, 45),
                datetime(2024, 11, 3, 1, 30, 0, 1),
            ],
            "fill_rate": [0.99995, 0.87655, 1.00005],
            "dock_delay_hours": [1.995, 1.9949, 2.0],
            "cases_ordered": [0, 32],
            "invoice_amount": [0.0, 10.005],
        },
    }
    for name, columns in edge_values.items():
        for column, choices in columns.items():
            for row, value in zip(
                rng.sample(tables[name], 2 * len(choices)), 2 * choices
            ):
                row[column] = value
    tables["fact_promotions"][3]["promo_end_date"] = date(9999, 12, 31)
