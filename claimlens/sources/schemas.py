"""Source table schemas. Fact keys are not enforced: values may be null and rows duplicated."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SHIPMENTS = build_schema(
    shipment_id=STRING,
    retailer_id=STRING,
    warehouse_id=STRING,
    carrier_id=STRING,
    sku_id=STRING,
    appointment_dt=TIMESTAMP_NTZ,
    arrival_dt=TIMESTAMP_NTZ,
    cases_ordered=INT,
    cases_shipped=INT,
    cases_received=INT,
    invoice_amount=DOUBLE,
    dock_delay_hours=DOUBLE,
    asn_submitted=BOOLEAN,
    asn_hours_before_arrival=DOUBLE,
    label_compliant=BOOLEAN,
    fill_rate=DOUBLE,
    delivered_in_full=BOOLEAN,
    on_time=BOOLEAN,
    fiscal_quarter=STRING,
    fiscal_month=STRING,
)

DEDUCTIONS = build_schema(
    deduction_id=STRING,
    shipment_id=STRING,
    retailer_id=STRING,
    warehouse_id=STRING,
    sku_id=STRING,
    carrier_id=STRING,
    deduction_date=DATE,
    reason_code=STRING,
    reason_description=STRING,
    deduction_amount=DOUBLE,
    invoice_amount=DOUBLE,
    deduction_pct=DOUBLE,
    is_valid=BOOLEAN,
    is_disputed=BOOLEAN,
    recovered_amount=DOUBLE,
    net_loss=DOUBLE,
    resolution_days=DOUBLE,
    promo_id=STRING,
    fiscal_quarter=STRING,
    fiscal_month=STRING,
)

PROMOTIONS = build_schema(
    promo_id=STRING,
    retailer_id=STRING,
    sku_id=STRING,
    promo_type=STRING,
    promo_start_date=DATE,
    promo_end_date=DATE,
    agreed_allowance_pct=DOUBLE,
)

# A revision is a full updated claim record plus its position in the change log.
REVISION_METADATA = build_schema(revision_id=LONG, revised_at=TIMESTAMP_NTZ)
REVISIONS = StructType(REVISION_METADATA.fields + DEDUCTIONS.fields)

# Raw CSV files, one row per line. Line 1 is the header.
FILE_LINES = build_schema(file_name=STRING, line_no=LONG, raw_line=STRING)

# The first column of each dimension is its primary key (unique and non-null).
RETAILERS = build_schema(
    retailer_id=STRING,
    retailer_name=STRING,
    channel=STRING,
    otif_threshold=DOUBLE,
    deduction_aggressiveness=STRING,
)
WAREHOUSES = build_schema(
    warehouse_id=STRING, warehouse_name=STRING, region=STRING, capacity_tier=STRING
)
PRODUCTS = build_schema(
    sku_id=STRING,
    sku_name=STRING,
    category=STRING,
    brand=STRING,
    unit_cost=DOUBLE,
    case_pack=INT,
)
CARRIERS = build_schema(
    carrier_id=STRING, carrier_name=STRING, on_time_rate=DOUBLE, tier=STRING
)
REASON_CODES = build_schema(code=STRING, description=STRING, typically_valid=DOUBLE)
DISPUTE_TERMS = build_schema(retailer_id=STRING, dispute_window_days=INT)

TABLES = {
    "fact_shipments": SHIPMENTS,
    "fact_deductions": DEDUCTIONS,
    "fact_promotions": PROMOTIONS,
    "deduction_revisions": REVISIONS,
    "shipment_csv": FILE_LINES,
    "deduction_csv": FILE_LINES,
    "dim_retailers": RETAILERS,
    "dim_warehouses": WAREHOUSES,
    "dim_products": PRODUCTS,
    "dim_carriers": CARRIERS,
    "dim_reason_codes": REASON_CODES,
    "dim_dispute_terms": DISPUTE_TERMS,
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, casting any whose type differs."""
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in schema.names if name not in actual_types]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")
    if list(actual_types) != schema.names:
        df = df.select(*schema.names)
    casts = {
        field.name: _cast_field(field)
        for field in schema
        if actual_types[field.name] != field.dataType
    }
    return df.withColumns(casts) if casts else df


def _cast_field(field: StructField) -> Column:
    column = F.col(field.name)
    if field.dataType == INT:
        # Exports write integers as floats (e.g. 52.0) when the column contains nulls.
        column = F.rint(column.cast(DOUBLE))
    return column.cast(field.dataType)


def literal_table(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame via Arrow, inlining the rows in the plan to avoid Python tasks."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return literal_table(spark, schema, [])
