"""Detect keys, tokens and passwords using only built-in Spark functions.

A broad regex extracts candidates, most of which are digests, identifiers or placeholders. A random
forest, trained on labelled findings and compiled into a column expression, filters out these false
positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.columns import any_word_pattern, located_matches, text_or_empty
from claimlens.llm.sampling import bounded_sample
from claimlens.llm.steps import store
from claimlens.llm.trees import Tree, fit_random_forest

# Words that are common in identifiers and placeholders but not in random keys.
DICTIONARY = tuple("""
    access account admin api application auth base build cache change class client code config
    connection content controller data default dummy enter environment error event example factory
    fake field file format get handler here http index insert item key list local manager message
    model name none null number object password path placeholder private project provider public
    redacted replace report request response sample secret server service session set string test
    the this todo token type update user value version view with xxxx your
    """.split())

# Context keywords matched against a candidate's surrounding text and file path.
SECRET_WORDS = (
    "secret token password passwd pwd key apikey credential auth bearer".split()
)
NON_SECRET_WORDS = (
    "commit sha md checksum digest hash etag uuid id revision order invoice".split()
)
EXAMPLE_WORDS = (
    "example sample dummy fake placeholder test tests fixtures mock docs".split()
)
CONFIG_WORDS = (
    "env config settings secrets credentials deploy yaml yml ini properties".split()
)
GENERATED_WORDS = "lock sum log vendor dist build".split()

_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_CANDIDATE_PATTERNS = (
    # The body of a private key.
    r"(?<=PRIVATE KEY-----\r?\n)[A-Za-z0-9+/=]++(?:\r?\n[A-Za-z0-9+/=]++)*+",
    # A quoted value in any assignment, or an unquoted value assigned to a secret-like name.
    r"""(?<=["'])(?<=[:=] ?.)[^\s"']{6,}+(?=["'])""",
    rf"""(?<=[:=] ?)(?<=(?i:{"|".join(SECRET_WORDS)}) ?[:=] ?)[^\s"'&;,]{{6,}}+""",
    # The password in a URL.
    r"(?<=:)(?<=://[\w.-]{1,40}:)[^\s@/]{4,}+(?=@)",
    # Any long token containing a digit or a lowercase-to-uppercase transition.
    rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{16}})(?={_TOKEN_CHAR}*?(?:[0-9]|[a-z][A-Z])){_TOKEN_CHAR}++={{0,2}}",
)
CANDIDATE_REGEX = f"(?<![A-Za-z0-9])(?:{'|'.join(_CANDIDATE_PATTERNS)})"


@dataclass(frozen=True)
class SecretForest:
    """A random forest over candidate features, and the dictionary used to compute them."""

    trees: Sequence[Tree]
    dictionary: Sequence[str]


def find_candidates(docs: DataFrame, path_column: str | None = None) -> DataFrame:
    """Return one row per candidate secret, ready for labelling.

    The columns are ``doc_id``, ``path``, ``start``, ``end``, ``value``, ``before`` and ``after``.
    """
    path = F.col(path_column) if path_column else F.lit(None).cast("string")
    matches = located_matches(text_or_empty(), CANDIDATE_REGEX)
    return docs.select("doc_id", path.alias("path"), F.inline(matches))


def fit_secret_forest(
    findings: DataFrame,
    max_rows: int = 20_000,
    num_trees: int = 16,
    max_depth: int = 6,
    dictionary: Sequence[str] = DICTIONARY,
) -> SecretForest:
    """Fit a random forest on up to ``max_rows`` candidates labelled with a boolean ``is_secret``.

    Findings with a null label or value are ignored, and duplicates count once. With no training
    data, no candidate can be ruled out, so the model assigns probability 1 to all of them.
    """
    labelled_df = findings.select("value", "before", "after", "path", "is_secret")
    valid_df = store(labelled_df.dropna(subset=["value", "is_secret"]).distinct())
    features = _build_features(dictionary)
    train_df = store(
        bounded_sample(valid_df, max_rows).select(
            F.col("is_secret").cast("double").alias("label"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    if train_df.isEmpty():
        return SecretForest([Tree(1.0)], dictionary)
    return SecretForest(
        fit_random_forest(train_df, list(features), num_trees, max_depth), dictionary
    )


def score_candidates(candidates: DataFrame, forest: SecretForest) -> DataFrame:
    """Add or replace the ``probability`` that a candidate is a secret, averaged over the trees."""
    features = _build_features(forest.dictionary)
    feature_struct = F.struct(*(value.alias(name) for name, value in features.items()))
    # Stage the features in the output column to avoid overwriting any other input column.
    fields = {name: F.col("probability")[name] for name in features}
    votes = [tree.prediction(fields) for tree in forest.trees]
    mean = F.aggregate(F.array(*votes), F.lit(0.0), lambda acc, vote: acc + vote) / len(
        votes
    )
    return candidates.withColumn("probability", feature_struct).withColumn(
        "probability", mean
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_column: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate whose ``probability`` is at least ``threshold``.

    Each row has ``doc_id``, ``start``, ``end``, and ``value_sha256`` in place of the raw secret.
    Null and empty texts produce no rows, a null path is treated as empty, and duplicate input rows
    produce duplicate findings. Texts are never truncated, and other columns are ignored.
    """
    return (
        score_candidates(find_candidates(docs, path_column), forest)
        # The explode blocks predicate pushdown, which would evaluate the trees a second time.
        .select(
            "doc_id",
            "start",
            "end",
            "value",
            F.explode(F.array("probability")).alias("p"),
        )
        .filter(F.col("p") >= threshold)
        .withColumn("value", F.sha2("value", 256))
        .withColumnsRenamed({"value": "value_sha256", "p": "probability"})
    )


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    value, before, after, path = map(
        text_or_empty, ("value", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))
    dictionary_pattern = "(?i)" + "|".join(
        rf"\Q{word}\E" for word in sorted(dictionary, key=len, reverse=True)
    )

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    def contains_any_word(text: Column, words: Sequence[str]) -> Column:
        return F.regexp_replace(text, "([a-z])([A-Z])", "$1 $2").rlike(
            any_word_pattern(words)
        )

    features = {
        "length": length,
        "digit_share": match_ratio("[0-9]"),
        "hex_share": match_ratio("[0-9a-fA-F]"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digit_transitions": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "symbol_transitions": match_ratio(
            "[A-Za-z0-9](?=[^A-Za-z0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
        ),
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": match_ratio(dictionary_pattern),
        "example_path": contains_any_word(path, EXAMPLE_WORDS),
        "settings_path": contains_any_word(path, CONFIG_WORDS),
        "generated_path": contains_any_word(path, GENERATED_WORDS),
        "assigned": before.rlike(r"""[:=] ?["']?\z"""),
        "secret_word_before": contains_any_word(before, SECRET_WORDS),
        "harmless_word_before": contains_any_word(before, NON_SECRET_WORDS),
        "example_word_near": contains_any_word(
            F.concat_ws(" ", before, after), EXAMPLE_WORDS
        ),
    }
    return {name: feature.cast("double") for name, feature in features.items()}
