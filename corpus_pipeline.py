"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns. Rows
are evaluated on their full text, IDs may be null or duplicated, and empty input gives empty output.

    spark-submit corpus_pipeline.py DATA_DIR NEW_OUTPUT_DIR
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import (
    decontamination,
    line_dedup,
    pieces,
    quality_classifier,
    simhash,
)
from claimlens.llm.columns import unique_column_name
from claimlens.llm.queries import read_table, training_labels
from claimlens.llm.steps import store, stored
from claimlens.llm.vocabulary import load_vocabulary
from claimlens.session import start_session


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as an empty string.

    If none of the documents are labeled, all are retained.
    """
    model = quality_classifier.fit_rule_ensemble(docs, training_labels(spark, sf_dir))
    return quality_classifier.filter_by_quality(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is recomputed when the text changes. Already null or blank documents are retained.
    """
    removed_col = unique_column_name(docs, "removed_lines")
    is_modified = F.size(removed_col) > 0
    deduped_df = line_dedup.dedup_lines(docs, output=removed_col)
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.filter(~is_modified | F.col("text").rlike(r"\S")).drop(
        removed_col
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID per SimHash cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace sampled ``piece_ids`` and their count ``n_pieces`` (null for null text)."""
    encoded_df = pieces.encode_documents(docs, load_vocabulary())
    return encoded_df.withColumn("n_pieces", F.array_size("piece_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared directory.

    Each intermediate output is deleted as soon as the next stage's output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in intermediate_stages:
            with stack.pop_all():
                docs = stack.enter_context(stored(stage(spark, docs, sf_dir)))
        return store(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(start_session(), arguments.data_dir).write.parquet(arguments.output_dir)
