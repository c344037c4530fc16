"""Table-level data profiling and integrity checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.exact import count_where, exact_sum, percent, round_half_up
from claimlens.functions.text import names_where
from claimlens.operators.joins import attach
from claimlens.operators.sizing import prepare_for_reuse
from claimlens.operators.stacking import union_and_sum, union_by_name
from claimlens.sources.schemas import INT, STRING, literal_table, build_schema

DIMENSION_KEYS = ("retailer_id", "warehouse_id", "sku_id", "carrier_id")

# Foreign key columns of each fact table.
FOREIGN_KEYS = {
    "fact_deductions": ("shipment_id", "promo_id", "reason_code", *DIMENSION_KEYS),
    "fact_shipments": DIMENSION_KEYS,
    "fact_promotions": ("retailer_id", "sku_id"),
}

# The table and column that each foreign key references.
FOREIGN_KEY_TARGETS = {
    "shipment_id": ("fact_shipments", "shipment_id"),
    "promo_id": ("fact_promotions", "promo_id"),
    "reason_code": ("dim_reason_codes", "code"),
    "retailer_id": ("dim_retailers", "retailer_id"),
    "warehouse_id": ("dim_warehouses", "warehouse_id"),
    "sku_id": ("dim_products", "sku_id"),
    "carrier_id": ("dim_carriers", "carrier_id"),
}


def dataset_profile(
    shipments: DataFrame, claims: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Return a one-row summary of row counts, claimed and recoverable totals, and invalid rate."""
    aggregates = [
        shipments.agg(F.count("*").alias("shipments")),
        promotions.agg(F.count("*").alias("promotions")),
        claims.agg(
            F.count("*").alias("deductions"),
            count_where("NOT is_valid").alias("invalid"),
            exact_sum("deduction_amount").alias("claimed"),
            exact_sum("deduction_amount", where="NOT is_valid").alias("recoverable"),
        ),
    ]
    return union_and_sum(aggregates, []).select(
        "shipments",
        "deductions",
        "promotions",
        round_half_up("claimed").alias("total_claimed"),
        round_half_up("recoverable").alias("total_recoverable"),
        percent("invalid", "deductions", 1).alias("invalid_pct"),
    )


def column_profile(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type, null count and distinct count, rounding doubles to four places."""
    counts = (
        union_by_name(
            _unpivot_as_text(mart).withColumn("mart", F.lit(name))
            for name, mart in marts.items()
        )
        .groupBy("mart", "column_name")
        .agg(
            F.count("*").alias("row_count"),
            count_where("isnull(text)").alias("null_count"),
            F.count_distinct("text").alias("distinct_count"),
        )
    )
    column_metadata = literal_table(
        counts.sparkSession,
        build_schema(mart=STRING, column_name=STRING, column_no=INT, data_type=STRING),
        [
            (name, column, position, type_name)
            for name, mart in marts.items()
            for position, (column, type_name) in enumerate(mart.dtypes, 1)
        ],
    )
    return column_metadata.join(counts, ["mart", "column_name"], "left").fillna(0)


def orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null and orphaned rows for each foreign key.

    Foreign and referenced keys are unioned and matched in one aggregation. This avoids join skew
    from placeholder ids, and each task shuffles a value only once.
    """
    foreign_key_dfs = [
        tables[table]
        .unpivot([], list(columns), "column_name", "value")
        .withColumn("used_by", F.lit(table))
        for table, columns in FOREIGN_KEYS.items()
    ]
    referenced_key_dfs = [
        tables[table].selectExpr(f"'{key}' AS column_name", f"{column} AS value")
        for key, (table, column) in FOREIGN_KEY_TARGETS.items()
    ]
    key_usage = (
        union_by_name(foreign_key_dfs + referenced_key_dfs)
        .groupBy("column_name", "value")
        .agg(
            F.expr("isnotnull(value) AND every(isnotnull(used_by)) AS orphan"),
            *(
                count_where(f"used_by = '{table}'").alias(table)
                for table in FOREIGN_KEYS
            ),
        )
        .unpivot(
            ["column_name", "value", "orphan"], list(FOREIGN_KEYS), "table_name", "uses"
        )
    )
    # Left join from the full list of foreign keys so that empty tables still appear in the result.
    all_foreign_keys = literal_table(
        key_usage.sparkSession,
        build_schema(table_name=STRING, column_name=STRING),
        [
            (table, column)
            for table, columns in FOREIGN_KEYS.items()
            for column in columns
        ],
    )
    counts = key_usage.groupBy(*all_foreign_keys.columns).agg(
        F.sum("uses").alias("total_rows"),
        F.expr("sum(if(isnull(value), uses, 0)) AS null_rows"),
        F.expr("sum(if(orphan, uses, 0)) AS orphan_rows"),
        count_where("orphan AND uses > 0").alias("orphan_values"),
    )
    return all_foreign_keys.join(counts, all_foreign_keys.columns, "left").fillna(0)


def repeated_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate ids in each table's first column and report how their rows differ.

    A single version means exact duplicates. Otherwise, ``differing_columns`` lists the conflicts.
    """
    return union_by_name(
        _find_duplicate_ids(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def _unpivot_as_text(df: DataFrame) -> DataFrame:
    string_columns = [
        (
            F.round(name, 4).cast(STRING)
            if type_name == "double"
            else F.col(name).cast(STRING)
        )
        for name, type_name in df.dtypes
    ]
    return (
        df.select(*string_columns)
        .toDF(*df.columns)
        .unpivot([], None, "column_name", "text")
    )


def _find_duplicate_ids(df: DataFrame) -> DataFrame:
    key, *value_columns = df.columns
    # Count ids first, so that only the few duplicates need a full-row comparison.
    duplicate_ids = prepare_for_reuse(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    versions = attach(df, duplicate_ids, [key], "inner").groupBy(*df.columns).count()
    conflict_conditions = {
        name: f"min({name}) < max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1"
        for name in value_columns
    }
    return versions.groupBy(F.col(key).alias("record_id")).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("version_count"),
        names_where(conflict_conditions).alias("differing_columns"),
    )
