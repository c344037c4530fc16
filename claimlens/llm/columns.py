"""Column expressions shared by multiple operators."""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(name: str = "text") -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def digest(text: Column) -> Column:
    """Return the 16-byte MD5 digest of ``text``, for use as a join or grouping key."""
    return F.unhex(F.md5(text))


def document_key() -> Column:
    """Return a non-null key that distinguishes documents even when ids are null or duplicated."""
    return digest(
        F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text")
    )


def document_sort_key(key: Column, *extra_cols: Column | str) -> Column:
    """Build a struct that sorts documents by id, nulls last, with ``key`` as the tiebreaker."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", key.alias("doc_key"), *extra_cols
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def any_word_pattern(words: Iterable[str]) -> str:
    """Build a case-insensitive regex matching any given word or phrase with no adjacent letter."""
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"


def running_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums by recursive doubling, since appending would be quadratic."""
    levels = F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int"))
    strides = F.transform(levels, lambda level: F.pow(F.lit(2), level).cast("int"))
    return F.aggregate(
        strides,
        numbers,
        lambda sums, stride: F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        ),
    )


def located_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping regex matches, with their offsets and context.

    Each match is a struct of ``start``, ``end``, ``value``, and the context ``before`` and
    ``after`` it. Context is limited to ``CONTEXT_CHARS`` characters and stops at adjacent matches.
    Returns null if there is no match. ``pattern`` must not match the empty string.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        deltas = F.transform(
            values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
        )
        return let(
            let(deltas, running_sums),
            lambda ends: F.transform(
                values,
                lambda value, i: F.struct(
                    (ends[i] - F.length(value)).alias("start"),
                    ends[i].alias("end"),
                    value.alias("value"),
                    F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                    F.substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
                ),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: build_matches(values, gaps)),
        ),
    )
