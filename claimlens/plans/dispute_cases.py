"""Export open claims to a dispute tool as one JSON document per retailer and shipment.

Each document is one line containing a case's claims and all of its delivery records. A case too
large for one line is split into numbered parts, which are written by different tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.operators.joins import attach, join_facts
from claimlens.operators.sizing import prepare_for_reuse
from claimlens.operators.stacking import union_by_name
from claimlens.sources.storage import materialize
from claimlens.sources.versions import replace_folder

MAX_ENTRIES_PER_PART = 20_000

CASE = ["retailer_id", "shipment_id"]
CLAIM_FIELDS = {
    "deduction_id": "string",
    "deduction_date": "date",
    "reason_code": "string",
    "deduction_amount": "double",
}
DELIVERY_FIELDS = {
    "retailer_id": "string",
    "warehouse_id": "string",
    "carrier_id": "string",
    "sku_id": "string",
    "appointment_dt": "timestamp_ntz",
    "arrival_dt": "timestamp_ntz",
    "on_time": "boolean",
    "dock_delay_hours": "double",
    "cases_ordered": "int",
    "cases_shipped": "int",
    "cases_received": "int",
    "fill_rate": "double",
    "delivered_in_full": "boolean",
    "asn_submitted": "boolean",
    "label_compliant": "boolean",
    "invoice_amount": "double",
}

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def export_cases(
    claims: DataFrame,
    shipments: DataFrame,
    output_dir: str,
    entries_per_part: int = MAX_ENTRIES_PER_PART,
) -> None:
    """Overwrite ``cases`` and ``set_aside`` in ``output_dir`` from the staged fact tables.

    A claim is open if it is invalid and undisputed. Resent claims are deduplicated. Open claims
    without a retailer or a matching shipment go to ``set_aside``, with the reason in ``problem``.
    Each case is split into parts of about ``entries_per_part`` claims and delivery records.
    """
    open_claims = prepare_for_reuse(
        claims.filter(rules.awaits_dispute()).select(*CASE, *CLAIM_FIELDS).distinct()
    )
    shipment_counts = shipments.groupBy("shipment_id").agg(
        F.count("*").alias("records")
    )
    rejection_reason = F.when(F.isnull("retailer_id"), "no retailer").when(
        F.isnull("records"), "no shipment"
    )
    validated_df = materialize(
        attach(open_claims, shipment_counts, ["shipment_id"]).withColumn(
            "problem", rejection_reason
        )
    )
    outputs = {
        "set_aside": validated_df.filter("isnotnull(problem)").drop("records"),
        "cases": _build_case_documents(
            validated_df.filter("isnull(problem)"), shipments, entries_per_part
        ),
    }
    for name, df in outputs.items():
        writer = df.write.format("json").options(**_JSON_OPTIONS)
        replace_folder(df.sparkSession, writer, output_dir, name)


def read_cases(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the exported documents. ``part`` ranges from 1 to ``parts``, with empty parts omitted.

    Duplicate delivery records are listed once, with their count in ``copies``. Each record lists
    the reason codes that it contradicts in ``refutes``.
    """
    claim_ddl, delivery_ddl = (
        ", ".join(map(" ".join, fields.items()))
        for fields in (CLAIM_FIELDS, DELIVERY_FIELDS)
    )
    schema = f"""
        retailer_id string, shipment_id string, part long, parts long,
        claims array<struct<{claim_ddl}>>,
        evidence array<struct<{delivery_ddl}, refutes array<string>, copies long>>"""
    reader = spark.read.schema(schema).options(**_JSON_OPTIONS, mode="FAILFAST")
    return reader.json(f"{output_dir}/cases")


def case_report(documents: DataFrame) -> DataFrame:
    """Return one row per case. A claim is refuted if every delivery record contradicts its reason.

    Each part is partially aggregated before the shuffle. Only ``deduction_ids`` grows with case
    size, and it is not computed if the caller drops it.
    """
    refuted_cents = sum(
        F.expr(
            f"int(every(forall(evidence, e -> array_contains(e.refutes, '{code}'))))"
        )
        * _sum_claim_cents(f"filter(claims, c -> c.reason_code = '{code}')")
        for code in rules.evidence_conditions()
    )
    deduction_ids = F.array_distinct(F.flatten(F.collect_list("claims.deduction_id")))
    totals_df = documents.groupBy(*CASE).agg(
        F.sum(F.size("claims")).alias("claims"),
        (_sum_claim_cents("claims") / 100).alias("open_amount"),
        F.array_join(F.sort_array(deduction_ids), ",").alias("deduction_ids"),
        F.min(F.array_min("claims.deduction_date")).alias("first_date"),
        F.max(F.array_max("claims.deduction_amount")).alias("deduction_amount"),
        F.expr("sum(aggregate(evidence, 0L, (n, e) -> n + e.copies)) AS evidence_rows"),
        (refuted_cents / 100).alias("refuted_amount"),
    )
    prioritized_df = totals_df.withColumn(
        "deduction_amount", rules.priority_by_amount()
    )
    return prioritized_df.withColumnRenamed("deduction_amount", "dispute_priority")


def _build_case_documents(
    claims: DataFrame, shipments: DataFrame, entries_per_part: int
) -> DataFrame:
    num_parts = F.ceil((F.count("*") + F.max("records")) / entries_per_part)
    cases = materialize(claims.groupBy(*CASE).agg(num_parts.alias("parts")))
    claim_entries = attach(claims, cases.filter("parts > 1"), CASE).select(
        *CASE,
        F.expr("ifnull(parts, 1) AS parts"),
        F.struct(*CLAIM_FIELDS).alias("claim"),
    )
    refuted_codes = (
        F.when(~F.expr(condition), code)
        for code, condition in rules.evidence_conditions().items()
    )
    delivery_struct = F.struct(
        *DELIVERY_FIELDS, F.array_compact(F.array(*refuted_codes)).alias("refutes")
    )
    delivery_records = shipments.select("shipment_id", delivery_struct.alias("record"))
    evidence_entries = (
        join_facts(cases, delivery_records, ["shipment_id"], "inner")
        .groupBy(*CASE, "parts", "record")
        .count()
        .select(
            *CASE,
            "parts",
            F.col("record").withField("copies", F.col("count")).alias("record"),
        )
    )
    part_number = F.pmod(F.xxhash64("claim", "record"), "parts") + 1
    return (
        union_by_name([claim_entries, evidence_entries])
        .groupBy(*CASE, part_number.alias("part"), "parts")
        .agg(
            F.sort_array(F.collect_list("claim")).alias("claims"),
            F.sort_array(F.collect_list("record")).alias("evidence"),
        )
    )


def _sum_claim_cents(claims_expr: str) -> Column:
    return F.expr(
        f"sum(aggregate({claims_expr}, 0d, (n, c) -> n + rint(c.deduction_amount * 100)))"
    )
