"""Helpers for building small document DataFrames. All text in these tests is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba re to mi lu sa ne ko di ér".split()

# Names of the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "doc_key counts line line_id key fingerprint root removals copies a.b".split()
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
    )


def add_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns likely to cause name collisions, each with its own name as the value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_cols)}
    )


def conflicting_columns_preserved(rows: list[dict]) -> bool:
    """Return whether ``rows`` is non-empty and all ``CONFLICTING_COLUMNS`` values are unchanged."""
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with a few English stop words."""
    words = []
    for pos in range(1, n_words + 1):
        fake_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = (
            rng.choice("the of and to in that with".split())
            if rng.random() < 0.3
            else fake_word
        )
        words.append(word + ("." if pos == n_words or rng.random() < 0.15 else ""))
    return " ".join(words)


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text by applying one of three corruptions to synthetic prose."""
    words = prose(rng, n_words).split()
    variants = (
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(w * 2 for w in words),
    )
    return rng.choice(variants)


def uses_python_udf(df: DataFrame) -> bool:
    """Return whether the physical plan contains a Python, pandas or Arrow UDF."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
