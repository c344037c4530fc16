"""Edit-distance self-join of lines using segment partitioning (Li, Deng, Wang and Feng, 2011).

If a line is split into ``t + 1`` segments, ``t`` edits leave at least one intact, shifted by at
most the number of segments between it and the nearer end. Each line is therefore indexed by its
segments, and probes the index with the few substrings that could match a segment of a line of equal
or shorter length. Lines of similar length use the same segment width, so they share probes.

Lines generated from the same template share a segment, which creates a hot key. Instead of being
compared pairwise, these lines are reindexed with that segment and the template's prefix and suffix
removed. No pairs are lost, because trimming the same number of characters from the same end of two
strings never increases their edit distance.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.edit_distance import (
    banded_distance,
    character_sketch,
    common_prefix_length,
)
from claimlens.llm.steps import (
    TILE_COLUMNS,
    hint_shuffle_hash,
    store,
    tile_grids,
    assign_tiles,
)
from claimlens.operators.joins import lookup_dimension
from claimlens.operators.stacking import union_by_name

# Round widths down to this many significant bits, so segments cover at least 8/9 of a long line.
_WIDTH_DIGITS = 4

# A key is hot if it exceeds this many tiles on both sides. Hot keys at the last level are tiled.
_HOT_KEY_TILES = 8
_MAX_LEVELS = 8

# Fraction of a hot key's lines that may deviate from the template's prefix or suffix.
_STRAY_SHARE = 0.02

# Columns carried through every level. ``size`` is the line's length before any trimming.
_SUMMARY_COLUMNS = ("line_id", "size", "sketch")


def with_probes(lines: DataFrame, max_edits: int) -> DataFrame:
    """Add ``chars`` (the length) and ``probes`` for each ``line``, with its own segments first.

    ``spans`` holds the 1-based ``start`` and the ``width`` of each probe.
    """
    with_widths = lines.withColumn("chars", F.length("line")).withColumns(
        {
            "width": _width(F.col("chars"), max_edits),
            "narrower": _width(F.col("chars") - max_edits, max_edits),
        }
    )
    base_cols, narrow_cols = (
        _probe_columns(F.col(name), max_edits) for name in ("width", "narrower")
    )
    widths_differ = F.col("narrower") < F.col("width")
    probe_cols = {
        n: F.concat(
            base_cols[n], F.when(widths_differ, narrow_cols[n]).otherwise(F.array())
        )
        for n in base_cols
    }
    return with_widths.withColumns(probe_cols).drop("width", "narrower")


def find_candidate_line_ids(probed: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``line_id`` of every line that shares an index key with a different line.

    Only these lines can form a pair. This prefilter needs just ``line_id`` and ``probes``, allows
    duplicate rows, and keeps the text of all other lines out of the join.
    """
    entries = probed.select(
        "line_id", F.xxhash64("line_id").alias("tag"), _explode_probes("key")
    )
    shared_keys = store(
        entries.groupBy("key")
        .agg(
            ((F.min("tag") < F.max("tag")) & (F.min("n") <= max_edits)).alias(
                "is_shared"
            )
        )
        .filter("is_shared")
        .select("key")
    )
    return (
        entries.join(hint_shuffle_hash(shared_keys), "key", "left_semi")
        .select("line_id")
        .distinct()
    )


def find_similar_lines(
    lines: DataFrame, max_edits: int = 2, tile_rows: int = 4096
) -> DataFrame:
    """Find pairs of distinct lines within ``max_edits``: ``left_id``, ``right_id`` and ``edits``.

    ``lines`` must have a ``line`` and a ``line_id`` that identifies it. Duplicate rows and null
    lines are dropped. Lines that share a segment are filtered by length and character counts in the
    join condition, so only likely pairs are materialized. Frequent segments are split into tiles of
    about ``tile_rows`` rows per side.
    """
    lines = store(
        lines.select("line_id", "line")
        .dropna()
        .distinct()
        .withColumn("sketch", character_sketch(F.col("line")))
    )
    candidates = union_by_name(
        _candidates_by_level(lines, max_edits, tile_rows)
    ).distinct()
    edits = banded_distance(F.col("left_line"), F.col("right_line"), max_edits)
    return (
        candidates.join(
            lines.selectExpr("line_id AS left_id", "line AS left_line"), "left_id"
        )
        .join(lines.selectExpr("line_id AS right_id", "line AS right_line"), "right_id")
        # With a plain projection, predicate pushdown would compute the distance twice.
        .select("left_id", "right_id", F.explode(F.array(edits)).alias("edits"))
        .dropna()
    )


def _candidates_by_level(
    lines: DataFrame, max_edits: int, tile_rows: int
) -> Iterator[DataFrame]:
    """Yield candidate pairs level by level, reindexing lines with hot keys for the next level."""
    index_lines = probe_lines = lines.selectExpr(
        "*", "length(line) AS size", "0L AS crowd"
    )
    for level in range(1, _MAX_LEVELS + 1):
        segments = _build_index_entries(index_lines, max_edits).filter(
            F.col("n") <= max_edits
        )
        sides = segments, _build_index_entries(probe_lines, max_edits)
        grids = tile_grids(*sides, "key", tile_rows)
        hot_keys = grids.filter(F.least("n_rows", "n_columns") > _HOT_KEY_TILES)
        if level == _MAX_LEVELS or hot_keys.isEmpty():
            yield _join_candidate_pairs(sides, grids, max_edits)
            return
        sides = [lookup_dimension(side, hot_keys, "key", "n_rows") for side in sides]
        is_hot = F.expr("isnotnull(n_rows) AND span.width > 0")
        yield _join_candidate_pairs(
            [side.filter(~is_hot) for side in sides], grids, max_edits
        )
        index_lines, probe_lines = _strip_shared_text(
            [side.filter(is_hot) for side in sides]
        )


def _build_index_entries(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per probe, with its position ``n`` and a join ``key``.

    Keys only match within the same ``crowd``, the column holding the previous level's hot key.
    """
    return (
        with_probes(lines, max_edits)
        .select("*", _explode_probes("probe"))
        .selectExpr(
            *_SUMMARY_COLUMNS,
            "line",
            "n",
            "xxhash64(crowd, probe) AS key",
            "spans[n] AS span",
        )
    )


def _explode_probes(name: str) -> Column:
    """Explode ``probes`` into a position ``n`` and a value column called ``name``.

    Every line has probes, so an outer explode returns the same rows as a regular one. For a regular
    explode, Spark would infer a filter that inlines the entire probes expression. That is many
    times larger than the rest of the plan, and the driver compiles and retains it for every step.
    """
    return F.posexplode_outer("probes").alias("n", name)


def _join_candidate_pairs(
    sides: Sequence[DataFrame], grids: DataFrame, max_edits: int
) -> DataFrame:
    projected = (side.select(*_SUMMARY_COLUMNS, "key") for side in sides)
    segments, probes = assign_tiles(*projected, "key", "line_id", grids)
    return (
        segments.alias("a")
        .join(probes.alias("b"), ["key", *TILE_COLUMNS])
        .filter(
            f"bit_count(a.sketch ^ b.sketch) <= {2 * max_edits} - (b.size - a.size)"
        )
        .filter(f"b.size - a.size BETWEEN 0 AND {max_edits}")
        .filter("a.size < b.size OR a.line_id < b.line_id")
        .selectExpr("a.line_id AS left_id", "b.line_id AS right_id")
    )


def _strip_shared_text(sides: Sequence[DataFrame]) -> list[DataFrame]:
    """Remove each line's hot segment, then trim the prefix and suffix lengths most lines share.

    The lengths are estimated from one tile per hot key. They affect performance, never the result.
    """
    remainder = F.overlay("line", F.lit(""), "span.start", "span.width")
    stripped = [side.withColumn("line", remainder) for side in sides]
    sample = store(
        stripped[0].filter("pmod(xxhash64(line_id), n_rows) = 0").select("key", "line")
    )
    reference_lines = store(
        sample.groupBy("key").agg(F.min_by("line", F.xxhash64("line")).alias("model"))
    )
    prefix_length = common_prefix_length(F.col("line"), F.col("model"))
    suffix_length = common_prefix_length(F.reverse("line"), F.reverse("model"))
    trim_lengths = store(
        sample.join(reference_lines, "key")
        .groupBy("key")
        .agg(
            F.percentile_approx(prefix_length, _STRAY_SHARE).alias("head"),
            F.percentile_approx(suffix_length, _STRAY_SHARE).alias("tail"),
        )
    )
    trim_expr = "substr(line, head + 1, length(line) - head - tail) AS line"
    with_lengths = (
        lookup_dimension(side, trim_lengths, "key", "head", "tail") for side in stripped
    )
    return [
        store(
            side.fillna(0, ["head", "tail"]).selectExpr(
                *_SUMMARY_COLUMNS, trim_expr, "key AS crowd"
            )
        )
        for side in with_lengths
    ]


def _width(chars: Column, max_edits: int) -> Column:
    exact_width = (F.greatest(chars, F.lit(0)) / (max_edits + 1)).cast("int")
    bits_to_clear = F.greatest(F.length(F.bin(exact_width)) - _WIDTH_DIGITS, F.lit(0))
    return exact_width.bitwiseAND(
        F.call_function("shiftleft", F.lit(-1), bits_to_clear)
    )


def _probe_columns(width: Column, max_edits: int) -> dict[str, Column]:
    """Build the ``probes`` and ``spans`` columns for a segment width, unshifted probes first."""
    probes, spans = [], []
    for shift in sorted(range(-max_edits, max_edits + 1), key=abs):
        for segment in range(abs(shift), max_edits - abs(shift) + 1):
            from_end = F.col("chars") - width * (max_edits + 1 - segment)
            start = (width * segment if 2 * segment <= max_edits else from_end) + (
                shift + 1
            )
            probes.append(
                F.xxhash64(width, F.lit(segment), F.col("line").substr(start, width))
            )
            spans.append(F.struct(start.alias("start"), width.alias("width")))
    return {"probes": F.array(*probes), "spans": F.array(*spans)}
