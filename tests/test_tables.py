"""Test reading source tables written by external tools."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimlens.sources import schemas
from claimlens.sources.tables import Tables
from tests.support import values


def test_types_and_column_order_are_conformed_to_schema(spark, tmp_path):
    product = {
        "extra": "ignored",
        "case_pack": 12,
        "unit_cost": 3,
        "brand": None,
        "category": "Snacks",
        "sku_name": "Crisps",
        "sku_id": 40001,
    }
    pq.write_table(pa.Table.from_pylist([product]), tmp_path / "dim_products.parquet")
    products = Tables(spark, tmp_path).read("dim_products")
    assert products.schema == schemas.PRODUCTS
    assert values(products, *products.columns) == [
        ("40001", "Crisps", "Snacks", None, 3.0, 12)
    ]


def test_missing_column_raises_instead_of_returning_nulls(spark, tmp_path):
    pq.write_table(
        pa.table({"code": ["DAMAGE"]}), tmp_path / "dim_reason_codes.parquet"
    )
    with pytest.raises(ValueError, match="description, typically_valid"):
        Tables(spark, tmp_path).read("dim_reason_codes")
