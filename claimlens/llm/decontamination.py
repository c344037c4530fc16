"""Detect and drop training documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm import postings
from claimlens.llm.columns import document_key, unique_column_name
from claimlens.llm.steps import store
from claimlens.sources.storage import create_session_folder

WINDOW_WORDS = 10


def build_temporary_index(docs: DataFrame) -> DataFrame:
    """Build an index of ``docs`` in the shared folder, retained until the application ends."""
    path = f"{create_session_folder(docs.sparkSession, 'index')}/segments"
    postings.write_index(docs, path)
    return postings.read_index(docs.sparkSession, path)


def measure_contamination(
    index: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 2
) -> DataFrame:
    """Measure each indexed row's overlap with windows of ``items`` (see :func:`postings.search`).

    The result has ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact matches), ``item_ids``
    (sorted ids of items with an exact match), ``n_near_hit`` (words covered by matches with up to
    ``slop`` intervening words) and the full list of ``matches``.

    Null and empty texts have no words, on either side. Items with a null id count towards hits but
    are omitted from ``item_ids``, which is deduplicated. A duplicate document is returned once per
    indexed copy. Texts of any length are searched in full, and other columns are ignored.
    """
    match = F.struct("start", "end", "item_id", "exact")
    matches_by_doc = store(
        postings.search(index, items, window_words, slop)
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_set(match)).alias("matches"))
    )
    matches = F.coalesce("matches", F.array())
    exact_matches = F.filter(matches, lambda match: match["exact"])
    return (
        index.select(F.inline("documents"))
        .join(matches_by_doc, "doc_key", "left")
        .select(
            "doc_id",
            "n_words",
            _span_union_length(exact_matches).alias("n_hit"),
            F.sort_array(
                F.array_distinct(F.array_compact(exact_matches["item_id"]))
            ).alias("item_ids"),
            _span_union_length(matches).alias("n_near_hit"),
            matches.alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows of ``docs`` that contain any window of ``items``, preserving all columns.

    Each row is checked on its own text, regardless of id. Rows with no words are kept, and the
    result is not deduplicated.
    """
    key = unique_column_name(docs, "doc_key")
    matches = postings.search(build_temporary_index(docs), items, window_words, slop)
    contaminated = store(matches.select(F.col("doc_key").alias(key)).distinct())
    return (
        docs.withColumn(key, document_key())
        .join(contaminated, key, "left_anti")
        .drop(key)
    )


def _span_union_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``, which must be sorted by start."""

    def make_state(total: Column, max_end: Column) -> Column:
        return F.struct(
            total.cast("long").alias("total"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        return make_state(
            acc["total"] + max_end - F.greatest(acc["reach"], span["start"]), max_end
        )

    return F.aggregate(spans, make_state(F.lit(0), F.lit(0)), merge_span)["total"]
