"""Definitions of the five marts, used by the jobs that publish and load them."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimlens.marts import anomalies, executive, reasons, retailers, warehouses
from claimlens.sources.tables import Tables


class Mart(NamedTuple):
    """A mart's build and publish settings, and the columns that hold its control totals.

    ``claim_grain`` is the key in ``totals.MART_GRAINS`` whose totals can replace row-level claims.
    """

    function: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    claim_grain: str
    folder: str
    schema: StructType
    row_order: Callable[[], list[Column]]
    count_column: str
    amount_column: str

    @property
    def model(self) -> str:
        """The mart's model name."""
        return self.function.__name__

    def build(self, tables: Tables, **overrides: DataFrame) -> DataFrame:
        """Build the mart from source tables. ``overrides`` can substitute staged tables by name."""
        inputs = [
            overrides[n] if n in overrides else tables.read(n) for n in self.inputs
        ]
        return self.function(*inputs)

    def from_raw(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Build the mart from the raw facts in ``data_dir``."""
        return self.build(Tables(spark, data_dir))


EXECUTIVE = Mart(
    executive.executive_kpis,
    inputs=("fact_deductions", "fact_shipments"),
    claim_grain="warehouse",
    folder="exec_kpis",
    schema=executive.SCHEMA,
    row_order=executive.row_order,
    count_column="total_deductions",
    amount_column="gross_deductions",
)
RETAILERS = Mart(
    retailers.retailer_performance,
    inputs=("fact_deductions", "dim_retailers"),
    claim_grain="reason",
    folder="retailer_performance",
    schema=retailers.SCHEMA,
    row_order=retailers.row_order,
    count_column="total_deductions",
    amount_column="gross_deduction_amt",
)
WAREHOUSES = Mart(
    warehouses.warehouse_otif,
    inputs=("fact_shipments", "fact_deductions", "dim_warehouses"),
    claim_grain="warehouse",
    folder="warehouse_otif",
    schema=warehouses.SCHEMA,
    row_order=warehouses.row_order,
    count_column="total_deductions",
    amount_column="total_deduction_amt",
)
REASONS = Mart(
    reasons.reason_code_analysis,
    inputs=("fact_deductions",),
    claim_grain="reason",
    folder="reason_code_analysis",
    schema=reasons.SCHEMA,
    row_order=reasons.row_order,
    count_column="total",
    amount_column="total_amount",
)
ANOMALIES = Mart(
    anomalies.deduction_anomalies,
    inputs=("fact_deductions", "dim_retailers"),
    claim_grain="reason",
    folder="deduction_anomalies",
    schema=anomalies.SCHEMA,
    row_order=anomalies.row_order,
    count_column="deduction_count",
    amount_column="total_deduction_amount",
)

MARTS = (EXECUTIVE, RETAILERS, WAREHOUSES, REASONS, ANOMALIES)
SOURCE_TABLES = tuple(dict.fromkeys(name for mart in MARTS for name in mart.inputs))
