"""Queries that run the operators on full tables in a data directory, with default parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import (
    decontamination,
    html_text,
    line_dedup,
    pieces,
    pii,
    quality_classifier,
    quality_rules,
    simhash,
)
from claimlens.llm.pii_kinds import CERTAIN_KINDS
from claimlens.llm.steps import store
from claimlens.llm.vocabulary import load_vocabulary

NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% label holdout set, or null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those in ``CERTAIN_KINDS``."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    docs = read_table(spark, data_dir, "documents")
    candidates_df = store(
        docs.select("doc_id", pii.proposed_spans().alias("proposals"))
    )
    classifier = pii.fit_span_classifier(candidates_df, proposals="proposals")
    return pii.find_personal_data(
        candidates_df, classifier, proposals="proposals"
    ).select(
        "doc_id",
        *(count_spans(kind.name) for kind in CERTAIN_KINDS),
        F.sha2(serialize_spans(F.filter("spans", pii.is_certain)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble fitted on the training labels."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_classifier.fit_rule_ensemble(docs, training_labels(spark, data_dir))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Sample a tokenization of each document and check whether it decodes to the original text."""
    vocabulary = load_vocabulary(model_file)
    encoded_df = pieces.encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return encoded_df.select(
        "doc_id",
        "piece_ids",
        F.array_size("piece_ids").cast("long").alias("n_pieces"),
        pieces.decode(F.col("piece_ids"), vocabulary)
        .eqNullSafe(F.col("text"))
        .alias("lossless"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate earlier ones and report where the originals occur."""
    deduped_df = line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))
    near_duplicate_lines = F.filter("removed_lines", lambda line: line["edits"] > 0)
    return deduped_df.select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.size(near_duplicate_lines).cast("long").alias("n_near_removed"),
        "removed_lines",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    index = decontamination.build_temporary_index(
        read_table(spark, data_dir, "documents")
    )
    overlap_df = decontamination.measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near_hit",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the weighted quality rules."""
    docs = read_table(spark, data_dir, "documents")
    counts_df = store(quality_rules.with_text_counts(docs).select("doc_id", "counts"))
    return quality_rules.apply_rules(
        counts_df, quality_rules.fit_rules(counts_df)
    ).select(
        "doc_id",
        "counts.n_words",
        "counts.word_chars",
        "counts.n_symbols",
        "counts.n_dup_lines",
        "counts.n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
        F.array_join("objections", ",").alias("objections"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
