"""Exact and near-duplicate line removal using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm import edit_join, edit_search
from claimlens.llm.columns import (
    digest,
    document_key,
    document_sort_key,
    unique_column_name,
    let,
)
from claimlens.llm.steps import hint_shuffle_hash, store


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    output: str = "removed_lines",
    edit_percent: int = 5,
) -> DataFrame:
    """Remove lines from ``text`` that are exact or near duplicates of any earlier corpus line.

    Two lines are near duplicates if their edit distance is at most ``max_edits`` or
    ``edit_percent`` of the longer line's length (rounded down), whichever is greater. Set
    ``edit_percent=0`` to use the same threshold for all lengths.

    Lines are split on ``\\n`` and ordered by ``doc_id`` (nulls last), then by line number.
    Different texts with the same id are ordered by hash. Lines shorter than ``min_chars`` require
    an exact match, since a few edits could turn them into unrelated lines. Blank lines are kept.

    Returns every row, adding or replacing the ``output`` column. For each removed line, it lists
    the zero-based ``line_no``, the ``source_doc_id`` and ``source_line_no`` of the earliest match,
    and their edit distance as ``edits``. A text becomes empty if all its lines are removed, and
    null text stays null. Rows with the same id and text get the same result, and empty input gives
    empty output. Lines are compared in full, regardless of length.
    """
    keyed_docs = docs.select(document_key().alias("doc_key"), "doc_id", "text")
    tolerance = edit_search.Tolerance(max_edits, edit_percent) if edit_percent else None
    occurrences = store(_occurrences(keyed_docs))
    ranked_lines = store(_rank_distinct_lines(occurrences))
    eligible_lines = _fetch_line_texts(
        keyed_docs, ranked_lines.filter(F.col("chars") >= min_chars)
    )
    with edit_search.stored_by_size(eligible_lines) as lines:
        matches = store(_find_earliest_matches(lines, max_edits, tolerance))
    removals = hint_shuffle_hash(
        store(
            _collect_removals(
                occurrences, store(_find_first_occurrences(ranked_lines, matches))
            )
        )
    )

    key_col = unique_column_name(docs, "doc_key")
    removals_col = unique_column_name(docs, "removals")
    joined = docs.withColumn(key_col, document_key()).join(
        removals.toDF(key_col, removals_col), key_col, "left"
    )
    deduped_text = _remove_lines(F.col("text"), F.col(removals_col)["line_no"])
    return joined.withColumns(
        {
            "text": F.when(F.isnull(removals_col), F.col("text")).otherwise(
                deduped_text
            ),
            output: F.coalesce(removals_col, F.array()),
        }
    ).drop(key_col, removals_col)


def _occurrences(keyed_docs: DataFrame) -> DataFrame:
    """Return the position, hash and length of each non-blank line, without its text."""
    lines = keyed_docs.select(
        "doc_key",
        "doc_id",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    ).filter(F.btrim("line", F.lit(" \t\v\f\r")) != "")
    return lines.select(
        document_sort_key(F.col("doc_key"), "line_no").alias("place"),
        digest(F.col("line")).alias("line_id"),
        F.length("line").alias("chars"),
    )


def _rank_distinct_lines(occurrences: DataFrame) -> DataFrame:
    """Count the ``copies`` of each distinct line and ``rank`` it by its ``first`` occurrence."""
    return (
        occurrences.groupBy("line_id", "chars")
        .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
        .orderBy("first")
        .withColumn("rank", F.monotonically_increasing_id())
    )


def _fetch_line_texts(keyed_docs: DataFrame, ranked_lines: DataFrame) -> DataFrame:
    """Look up the text of each ranked line in the document where it first occurs."""
    lines_by_doc = ranked_lines.groupBy("first.doc_key").agg(
        F.collect_list(F.struct("rank", "first.line_no", "chars")).alias("at")
    )
    return (
        keyed_docs.dropDuplicates(["doc_key"])
        .join(hint_shuffle_hash(lines_by_doc), "doc_key")
        .withColumn("lines", F.split("text", "\n"))
        .select("lines", F.inline("at"))
        .selectExpr("rank", "lines[line_no] AS line", "chars AS size")
    )


def _find_earliest_matches(
    lines: DataFrame, max_edits: int, tolerance: edit_search.Tolerance | None
) -> DataFrame:
    """Return the earliest ``source`` and its ``edits`` for each ``rank`` with an earlier match."""
    short_lines = (
        lines.filter(F.col("size") < tolerance.long_chars) if tolerance else lines
    )
    pairs = _find_similar_pairs(
        short_lines.selectExpr("rank AS line_id", "line"), max_edits
    )
    if tolerance:
        long_lines = lines.filter(F.col("size") >= tolerance.least_chars)
        pairs = pairs.unionByName(
            edit_search.find_earliest_similar(long_lines, tolerance)
        )
    return edit_search.select_earliest_source(pairs)


def _find_similar_pairs(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return all line pairs within ``max_edits``, with the later line as ``rank``."""
    candidate_ids = edit_join.find_candidate_line_ids(
        edit_join.with_probes(lines, max_edits), max_edits
    )
    pairs = edit_join.find_similar_lines(
        lines.join(hint_shuffle_hash(candidate_ids), "line_id", "left_semi"), max_edits
    )
    return pairs.selectExpr(
        "greatest(left_id, right_id) AS rank",
        "least(left_id, right_id) AS source",
        "edits",
    )


def _find_first_occurrences(ranked_lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the position of the earliest exact or near match for each duplicated line."""
    located_matches = matches.join(
        hint_shuffle_hash(
            ranked_lines.selectExpr("rank AS source", "first AS earlier")
        ),
        "source",
    )
    return (
        ranked_lines.join(hint_shuffle_hash(located_matches), "rank", "left")
        .filter("copies > 1 OR isnotnull(source)")
        .selectExpr(
            "line_id",
            "coalesce(earlier, first) AS first",
            "coalesce(edits, 0) AS edits",
        )
    )


def _collect_removals(
    occurrences: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    removal = F.struct(
        "place.line_no",
        F.col("first.doc_id").alias("source_doc_id"),
        F.col("first.line_no").alias("source_line_no"),
        "edits",
    )
    return (
        occurrences.join(hint_shuffle_hash(first_occurrences), "line_id")
        .filter("place > first")
        .groupBy("place.doc_key")
        .agg(F.sort_array(F.collect_set(removal)).alias("removals"))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from ``text``. ``line_numbers`` must be in ascending order."""

    def slice_retained_lines(lines: Column) -> Column:
        return F.zip_with(
            F.concat(F.array(F.lit(-1)), line_numbers),
            F.concat(line_numbers, F.array(F.size(lines))),
            lambda lower, upper: F.slice(lines, lower + 2, upper - lower - 1),
        )

    return F.array_join(F.flatten(let(F.split(text, "\n"), slice_retained_lines)), "\n")
