"""Find the earliest near-duplicate of each long line, with an edit limit proportional to length.

Each line is split into fixed-width segments and indexed by the rarest ones, always more of them
than its edit limit. An edit changes at most one segment, so the others appear intact, at a nearby
offset, in any similar line. Every substring of a line is therefore looked up among the segments of
earlier lines. Both sides are partitioned by ``zone``, a hash of the length class, the position
block, and the characters starting at the first space (the anchor). Adjacent substrings share an
anchor, so they are shuffled to the same zone as a single chunk of text.

Rare segments yield candidate pairs directly. Lines that must be indexed by a common segment form a
hot group, of which only the earliest line, the head, is indexed. A line that matches the head, as
is typical of near-duplicates, needs no further comparison with the group. Other lines are joined to
the group on a condition that compares character counts and then edit distance, so that only
matching pairs are materialised.

Candidates are generated from a one-byte-per-character encoding of the lines, and verified against
the original text.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.edit_distance import distance_within
from claimlens.llm.steps import (
    TILE_COLUMNS,
    hint_shuffle_hash,
    store,
    stored,
    tile_grids,
    assign_tiles,
)
from claimlens.operators.stacking import union_by_name
from claimlens.session import changed_settings

# Line lengths within a length class differ by less than this factor.
_LENGTH_CLASS_RATIO = 1.5

# Offsets in a length class are split into about this many blocks, sized in whole strips of text.
_BLOCKS_PER_CLASS = 5
_STRIP_CHARS = 64

# Block labels are ordered by length class, with this many reserved per class.
_LABELS_PER_CLASS = 32

# Number of characters, starting at the anchor, that determine a substring's zone within its block.
_ROUTE_CHARS = 4

# Work is split into at most this many passes, to limit the shuffle data on disk at any one time.
_COUNTING_PASSES = 2
_LOOKUP_PASSES = 12
_TURN_CHARS = 25_000_000

# Target number of segments per task, across all of its zones.
_ZONE_SEGMENTS = 200_000

# Coalesce factor for a pass's output, which is far smaller than its intermediate data.
_TASKS_PER_FILE = 8

# A segment is common if it occurs more than this many times in its length class.
_RARE_SEGMENT_THRESHOLD = 16

_COUNT_COLUMNS = tuple(f"counts_{n}" for n in range(8))

# Rows per tile side in a hot group, and the tiles per grid side beyond which tiles also grow.
_TILE_ROWS = 256
_GRID_TILES = 16

# A line's candidates are verified in these batches, earliest first, until one matches.
_BATCH_FILTERS = ("n = 1", "n BETWEEN 2 AND 8", "n > 8")

_COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
_DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}
_SMALL_PARQUET_PAGES_CONF = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class Tolerance:
    """Edit distance threshold: ``percent`` of the longer line's length, but at least ``edits``."""

    edits: int
    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 25:
            raise ValueError(f"The percentage must be from 1 to 25, not {self.percent}")

    @property
    def long_chars(self) -> int:
        """The minimum length at which the percentage allows more than ``edits``."""
        return -(-100 * (self.edits + 1) // self.percent)

    @property
    def least_chars(self) -> int:
        """The minimum length of a line that can match a long line."""
        return self.long_chars - self.edits - 1

    @property
    def width(self) -> int:
        """A segment width giving lines of at least ``least_chars`` more segments than ``reach``."""
        return (
            (100 - self.percent) * (self.edits + 1) // (self.percent * (self.edits + 2))
        )

    def limit(self, size: Column) -> Column:
        """Return the edit limit for a pair whose longer line has length ``size``."""
        return F.greatest(
            _int_div(size.cast("long") * self.percent, 100), F.lit(self.edits)
        )

    def reach(self, size: Column) -> Column:
        """Return the maximum edit distance between a line of length ``size`` and any match."""
        return _int_div(size.cast("long") * self.percent, 100 - self.percent)


@dataclass(frozen=True)
class _Pass:
    """One of ``count`` passes over the data, with ``tasks`` shuffle partitions.

    It covers the inclusive range ``labels`` or, if that is unset, every ``count``-th label.
    """

    number: int
    count: int
    tasks: int
    labels: tuple[int, int] | None = None

    def takes(self, label: Column) -> Column:
        if self.labels:
            return label.between(*self.labels)
        return F.pmod(label, F.lit(self.count)) == self.number

    def may_need(self, margin: float = 0) -> Column:
        """Test whether ``size``, within a relative ``margin``, can be in a class of ``labels``."""
        first, last = (
            _LENGTH_CLASS_RATIO ** (label // _LABELS_PER_CLASS) for label in self.labels
        )
        min_size = first / (1 + margin)
        max_size = last * _LENGTH_CLASS_RATIO / (1 - margin)
        return F.col("size").between(int(min_size), int(max_size) + 1)

    def run(self, df: DataFrame) -> DataFrame:
        """Materialise ``df``, using ``tasks`` partitions for every shuffle.

        Adaptive query execution is disabled because it has nothing left to optimise. It would only
        make the driver replan the whole pass after each stage, and keep two versions of the plan.
        """
        settings = _DISABLE_AQE_CONF | {"spark.sql.shuffle.partitions": str(self.tasks)}
        with changed_settings(df.sparkSession, settings):
            return store(df.coalesce(self.tasks // _TASKS_PER_FILE + 1))


@contextmanager
def stored_by_size(lines: DataFrame) -> Iterator[DataFrame]:
    """Temporarily store lines sorted by ``size``, so that scans filtering on it can skip pages."""
    with ExitStack() as stack:
        with changed_settings(lines.sparkSession, _SMALL_PARQUET_PAGES_CONF):
            sorted_lines = stack.enter_context(
                stored(lines.sortWithinPartitions("size"))
            )
        yield sorted_lines


def find_earliest_similar(lines: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return each near-duplicate's ``rank``, earliest prior match (``source``), and ``edits``.

    ``lines`` is scanned many times, but the result does not depend on it. Each ``line`` must be
    distinct, with a ``size`` of at least ``least_chars`` and a unique ``rank``: a long that defines
    the order.
    """
    encoded = _as_bytes(lines)
    blocks = _explode_own_class_blocks(encoded, tolerance.width, None)
    label_chars = dict(
        blocks.groupBy("label").agg(F.expr("sum(high - low + 1)")).collect()
    )
    passes = _plan_counting_passes(sum(label_chars.values()), tolerance)
    choices = union_by_name(
        [p.run(_rarest_segments(encoded, tolerance, p)) for p in passes]
    )
    hot_choices = choices.filter("rare < size(chosen)")
    hot_lines = _as_bytes(_filter_by_ranks(lines, hot_choices.select("rank")))
    common = store(
        _explode_segments(hot_lines, hot_choices, tolerance).filter("is_common")
    )
    heads = store(
        common.groupBy("label", "zone", "tag").agg(F.min("rank").alias("source"))
    )
    passes = _plan_lookup_passes(label_chars or {0: 1}, tolerance)
    with changed_settings(lines.sparkSession, _COPARTITION_JOIN_CONF):
        hits = union_by_name(
            [p.run(_look_up(encoded, choices, heads, tolerance, p)) for p in passes]
        )

    candidates = store(
        hits.groupBy("rank", "source", "needed")
        .agg(F.sum("shared").alias("shared"))
        .filter("isnull(needed) OR shared >= needed")
        .selectExpr("rank", "source", "isnull(needed) AS is_head")
    )
    members = store(
        common.join(hint_shuffle_hash(heads), ["zone", "tag"])
        .select("rank", "source")
        .distinct()
    )
    ranks = candidates.select(F.explode(F.array("rank", "source")).alias("rank"))
    texts = store(_filter_by_ranks(lines, ranks.union(members.select("rank"))))
    counts = store(_with_character_counts(_as_bytes(texts)))

    matches = _earliest_verified(
        _filter_pairs_by_counts(candidates, counts, tolerance), texts, tolerance
    )
    probes = store(
        candidates.filter("is_head")
        .join(
            hint_shuffle_hash(matches.selectExpr("rank", "source AS best")),
            "rank",
            "left",
        )
        .selectExpr("rank", "source", "coalesce(best, rank) AS bound")
        .filter("source < bound")
    )
    if probes.isEmpty():
        return matches
    texts_with_counts = texts.drop("size").join(hint_shuffle_hash(counts), "rank")
    return select_earliest_source(
        matches.union(
            _match_in_hot_groups(probes, members, texts_with_counts, tolerance)
        )
    )


def select_earliest_source(pairs: DataFrame) -> DataFrame:
    """Return the minimum ``source`` for each ``rank``, with the corresponding ``edits``."""
    return pairs.groupBy("rank").agg(
        F.min("source").alias("source"), F.min_by("edits", "source").alias("edits")
    )


def _as_bytes(lines: DataFrame) -> DataFrame:
    """Encode each character as its last UTF-8 byte, which never increases an edit distance.

    Spark scans a string from its start for every substring, but slices binary values directly.
    """
    latin1 = F.decode(F.col("line").cast("binary"), "ISO-8859-1")
    last_bytes = F.regexp_replace(latin1, r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])", "")
    ascii_bytes = F.when(
        F.octet_length("line") == F.col("size"), F.col("line").cast("binary")
    )
    return lines.withColumn(
        "line", ascii_bytes.otherwise(F.encode(last_bytes, "ISO-8859-1"))
    )


def _plan_counting_passes(chars: int, tolerance: Tolerance) -> list[_Pass]:
    count = min(chars // _TURN_CHARS + 1, _COUNTING_PASSES)
    return [
        _Pass(number, count, _num_tasks(chars // count, tolerance))
        for number in range(count)
    ]


def _plan_lookup_passes(
    label_chars: Mapping[int, int], tolerance: Tolerance
) -> list[_Pass]:
    """Split labels into similarly sized contiguous ranges, so each reads few length classes."""
    total = sum(label_chars.values())
    cumulative = 0
    labels_by_pass = defaultdict(list)
    count = min(total // _TURN_CHARS + 1, _LOOKUP_PASSES)
    for label in sorted(label_chars):
        labels_by_pass[(cumulative + label_chars[label] // 2) * count // total].append(
            label
        )
        cumulative += label_chars[label]
    return [
        _Pass(
            number,
            count,
            _num_tasks(sum(map(label_chars.get, labels)), tolerance),
            (labels[0], labels[-1]),
        )
        for number, labels in labels_by_pass.items()
    ]


def _num_tasks(chars: int, tolerance: Tolerance) -> int:
    return chars // (tolerance.width * _ZONE_SEGMENTS) + 1


def _rarest_segments(lines: DataFrame, tolerance: Tolerance, turn: _Pass) -> DataFrame:
    """Select the segments to index for each line that has a non-unique segment.

    ``chosen`` holds their start offsets, and its first ``rare`` entries are rare segments. Indexing
    ``reach + 1`` segments finds every match. One more is added if it is rare, to filter out lines
    that share a single segment by chance.
    """
    size, width = F.col("size"), tolerance.width
    min_segments = tolerance.reach(size) + 1
    unique_starts = F.array_except(
        F.sequence(F.lit(0), size - width, F.lit(width)), "repeated"
    )
    num_segments = F.when(F.col("rare") > min_segments, min_segments + 1).otherwise(
        min_segments
    )
    return (
        lines.withColumn("group", _length_class(size))
        .filter(turn.takes(F.col("group")))
        .withColumn("start", _explode_range(F.lit(0), size - width, width))
        .withColumn("gram", F.substring("line", F.col("start") + 1, width))
        .select(F.xxhash64("group", "gram").alias("key"), "rank", "size", "start")
        .repartition(turn.tasks, "key")
        .withColumn("copies", F.count("*").over(Window.partitionBy("key")))
        .filter("copies > 1")
        .groupBy("rank", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("copies", "start")))["start"].alias(
                "repeated"
            ),
            (
                _int_div(size, width)
                - F.count_if(F.col("copies") > _RARE_SEGMENT_THRESHOLD)
            ).alias("rare"),
        )
        .withColumn(
            "chosen", F.slice(F.concat(unique_starts, "repeated"), 1, num_segments)
        )
        .drop("repeated")
    )


def _look_up(
    lines: DataFrame,
    choices: DataFrame,
    heads: DataFrame,
    tolerance: Tolerance,
    turn: _Pass,
) -> DataFrame:
    """Probe the index and count each line's segments ``shared`` with each earlier ``source``.

    ``needed`` is the count that a candidate pair requires, or null for the head of a hot group.
    """
    size_filter = turn.may_need(tolerance.percent / (100 - tolerance.percent))
    index = union_by_name(
        [
            _explode_segments(
                lines.filter(size_filter), choices.filter(size_filter), tolerance, turn
            )
            .filter("NOT is_common")
            .selectExpr("zone", "tag", "rank AS source", "size", "start", "kept"),
            heads.filter(turn.takes(F.col("label"))).drop("label"),
        ]
    ).repartition(turn.tasks, "zone")
    probes = (
        _pieces(lines.filter(turn.may_need()), tolerance, turn)
        .repartition(turn.tasks, "zone")
        .withColumn(
            "step", _explode_range(F.lit(0), F.length("piece") - tolerance.width)
        )
        .withColumn(
            "tag", F.hash(F.substring("piece", F.col("step") + 1, tolerance.width))
        )
    )
    limit = tolerance.limit(F.greatest("a.size", "b.size"))
    shift = F.expr("b.start + step - a.start")
    size_diff = F.expr("b.size - a.size")
    return (
        probes.alias("b")
        .join(hint_shuffle_hash(index).alias("a"), ["zone", "tag"])
        .filter("source < rank")
        # Position filter: both the segment's shift and the remaining length difference cost edits.
        .filter(F.isnull("kept") | (F.abs(shift) + F.abs(size_diff - shift) <= limit))
        .groupBy("rank", "source", (F.col("kept") - limit).alias("needed"))
        .agg(F.count("*").alias("shared"))
    )


def _explode_segments(
    lines: DataFrame,
    choices: DataFrame,
    tolerance: Tolerance,
    turn: _Pass | None = None,
) -> DataFrame:
    """Replicate each line's indexed segments to every zone where a similar line may probe them."""
    size, width = F.col("size"), tolerance.width
    max_edits = tolerance.reach(size)
    by_class = lines.withColumn(
        "group",
        _explode_range(
            _length_class(size - max_edits), _length_class(size + max_edits)
        ),
    )
    drift = _int_div(max_edits + 1, 2)
    default_starts = F.sequence(
        F.lit(0), F.least((max_edits + 1) * width, size - width), F.lit(width)
    )
    return (
        _explode_blocks(by_class, width, turn, drift)
        .join(hint_shuffle_hash(choices.drop("size")), "rank", "left")
        .withColumn("chosen", F.coalesce("chosen", default_starts))
        .withColumn("kept", F.size("chosen"))
        .select("*", F.posexplode("chosen").alias("n", "start"))
        .filter("start BETWEEN low AND high")
        .withColumn("at", F.expr("start - low"))
        .withColumn("zone", _zone_key(_anchor_position(tolerance), tolerance))
        .withColumn("tag", F.hash(F.substring("line", F.col("at") + 1, width)))
        .withColumn("is_common", F.expr("n >= coalesce(rare, kept)"))
        .select("label", "zone", "tag", "rank", "size", "start", "kept", "is_common")
    )


def _pieces(lines: DataFrame, tolerance: Tolerance, turn: _Pass) -> DataFrame:
    """Split lines into chunks that cover every segment-width substring exactly once.

    Substrings anchored at the same space share a ``piece``. Any other substring gets its own.
    """
    width = tolerance.width
    max_offset = _max_anchor_offset(tolerance)
    at_boundary = "at = 0 OR binary(substring(line, at, 1)) = binary(' ')"
    follows_unanchored = (
        f"NOT contains(binary(substring(line, at + 1, {max_offset})), binary(' '))"
    )
    return (
        _explode_own_class_blocks(lines, width, turn)
        .withColumn("at", _explode_range(F.lit(0), F.expr("high - low")))
        .filter(f"{at_boundary} OR {follows_unanchored}")
        .withColumn("anchor", _anchor_position(tolerance))
        .select(
            _zone_key(F.col("anchor"), tolerance).alias("zone"),
            "rank",
            "size",
            F.expr("low + at AS start"),
            F.expr(
                f"substring(line, at + 1, least(anchor, high - low) - at + {width}) AS piece"
            ),
        )
    )


def _explode_own_class_blocks(
    lines: DataFrame, width: int, turn: _Pass | None
) -> DataFrame:
    return _explode_blocks(
        lines.withColumn("group", _length_class(F.col("size"))), width, turn, drift=0
    )


def _explode_blocks(
    lines: DataFrame, width: int, turn: _Pass | None, drift: Column | int
) -> DataFrame:
    """Explode lines into one row per ``block``, padded by ``drift`` on both sides.

    Each row holds the text of the substrings that start between ``low`` and ``high``. Blocks are
    numbered from the line's midpoint, relative to which an edit shifts an offset by only half a
    character.
    """
    size = F.col("size")
    block = F.col("block")
    span = F.col("span")
    num_strips = F.ceil(
        F.pow(_LENGTH_CLASS_RATIO, "group") / (_BLOCKS_PER_CLASS * _STRIP_CHARS)
    ).cast("int")
    middle = _int_div(size, 2)
    bounds = (
        F.floor(pos / span).cast("int")
        for pos in (-middle - drift, size - middle + drift)
    )
    low = middle + block * span - drift
    high = middle + (block + 1) * span - 1 + drift
    blocks = F.sequence(*bounds)
    if turn:
        # A row filter would inline this pass's literals into the generated code of the downstream
        # loops, so every pass would have to compile and warm up its own copy.
        blocks = F.filter(blocks, lambda block_id: turn.takes(_block_label(block_id)))
    return (
        lines.withColumn("span", num_strips * _STRIP_CHARS)
        .withColumn("block", F.explode(blocks))
        .withColumn("label", _block_label(block))
        .withColumns(
            {"low": F.greatest(low, F.lit(0)), "high": F.least(high, size - width)}
        )
        .filter("low <= high")
        .withColumn(
            "line", F.substring("line", F.col("low") + 1, F.expr("high - low") + width)
        )
    )


def _block_label(block: Column) -> Column:
    return F.col("group") * _LABELS_PER_CLASS + block + _LABELS_PER_CLASS // 2


def _max_anchor_offset(tolerance: Tolerance) -> int:
    """Return the maximum offset of the anchor space within a substring."""
    return max(tolerance.width - _ROUTE_CHARS, 0)


def _anchor_position(tolerance: Tolerance) -> Column:
    """Locate the anchor space of the substring starting at ``at``, falling back to ``at``."""
    cases = (
        f"WHEN binary(substring(line, at + {n + 1}, 1)) = binary(' ') THEN {n}"
        for n in range(_max_anchor_offset(tolerance) + 1)
    )
    return F.expr(f"at + CASE {' '.join(cases)} ELSE 0 END")


def _zone_key(anchor: Column, tolerance: Tolerance) -> Column:
    key_chars = F.substring(
        "line", anchor + 1, tolerance.width - _max_anchor_offset(tolerance)
    )
    return F.hash("group", "block", key_chars)


def _with_character_counts(lines: DataFrame) -> DataFrame:
    """Compute a 32-bucket character histogram for each line, with counts modulo 32.

    Four counts are packed into each of ``_COUNT_COLUMNS``. They use a Johnson code, in which
    incrementing or decrementing a count flips one bit.
    """
    bucket = F.ascii(F.decode("byte", "ISO-8859-1")) % (4 * len(_COUNT_COLUMNS))
    code = F.expr(
        "shiftleft(shiftright(65535L << 16, int(count % 32)) & 65535, kind % 4 * 16)"
    )
    packed = (
        F.bit_or(F.when(_int_div(F.col("kind"), 4) == n, code).otherwise(0)).alias(name)
        for n, name in enumerate(_COUNT_COLUMNS)
    )
    return (
        lines.repartition("rank")
        .withColumn("at", _explode_range(F.lit(1), F.col("size")))
        .groupBy("rank", "size", F.expr("substring(line, at, 1) AS byte"))
        .count()
        .groupBy("rank", "size", bucket.alias("kind"))
        .agg(F.sum("count").alias("count"))
        .groupBy("rank", "size")
        .agg(*packed)
    )


def _counts_within_tolerance(tolerance: Tolerance) -> Column:
    """Test whether the lengths and character counts of lines ``a`` and ``b`` allow a match."""
    limit = tolerance.limit(F.greatest("a.size", "b.size"))
    size_diff = F.expr("abs(a.size - b.size)")
    hamming_distance = " + ".join(
        f"bit_count(a.{name} ^ b.{name})" for name in _COUNT_COLUMNS
    )
    return (size_diff <= limit) & (F.expr(hamming_distance) + size_diff <= 2 * limit)


def _filter_pairs_by_counts(
    pairs: DataFrame, counts: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Keep the (``rank``, ``source``) pairs whose character counts are within tolerance."""
    return (
        pairs.join(
            hint_shuffle_hash(counts.withColumnRenamed("rank", "source")).alias("a"),
            "source",
        )
        .join(hint_shuffle_hash(counts).alias("b"), "rank")
        .filter(_counts_within_tolerance(tolerance))
        .select("rank", "source")
    )


def _match_in_hot_groups(
    probes: DataFrame, members: DataFrame, lines: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Return members matching each probe, including the earliest if it precedes ``bound``.

    In ``probes`` and ``members``, ``source`` is the head of a hot group. ``lines`` must include
    character counts. Two lines that share several groups are compared only in the first.
    """

    def attach_line_data(side: DataFrame, *extra_cols: str) -> DataFrame:
        heads = F.sort_array(F.collect_list("source")).alias("heads")
        return (
            store(
                lines.join(
                    hint_shuffle_hash(side.groupBy("rank", *extra_cols).agg(heads)),
                    "rank",
                )
            )
            .select("*", F.posexplode("heads").alias("n", "source"))
            .withColumn("heads", F.slice("heads", 1, F.col("n")))
        )

    bounds = probes.groupBy("source").agg(F.max("bound").alias("bound"))
    eligible = members.join(hint_shuffle_hash(bounds), "source").filter(
        "rank > source AND rank < bound"
    )
    members = attach_line_data(eligible)
    probes = attach_line_data(probes, "bound")
    grids = tile_grids(members, probes, "source", _TILE_ROWS).withColumns(
        {
            n: F.least(n, F.ceil(F.sqrt(F.col(n) * _GRID_TILES)))
            for n in ("n_rows", "n_columns")
        }
    )
    matches = _earliest_in_tiles(members, probes, grids, "tile_row = 0", tolerance)
    if grids.filter("n_rows > 1").isEmpty():
        return matches
    # A probe similar to many members has a match by now. Tighten its bound to skip later members.
    probes = probes.join(
        hint_shuffle_hash(matches.selectExpr("rank", "source AS best")), "rank", "left"
    )
    probes = probes.withColumn("bound", F.coalesce("best", "bound"))
    return matches.union(
        _earliest_in_tiles(members, probes, grids, "tile_row > 0", tolerance)
    )


def _earliest_in_tiles(
    members: DataFrame,
    probes: DataFrame,
    grids: DataFrame,
    tile_filter: str,
    tolerance: Tolerance,
) -> DataFrame:
    """Like :func:`_earliest_verified`, for the pairs in the tiles selected by ``tile_filter``."""
    a, b = (
        side.filter(tile_filter)
        for side in assign_tiles(members, probes, "source", "rank", grids)
    )
    is_new_pair = F.expr("NOT arrays_overlap(a.heads, b.heads)")
    is_candidate = (
        F.expr("a.rank < b.bound") & _counts_within_tolerance(tolerance) & is_new_pair
    )
    limit = tolerance.limit(F.greatest("a.size", "b.size"))
    edits = distance_within(F.col("b.line"), F.col("a.line"), limit)
    matches = (
        a.alias("a")
        .join(b.hint("merge").alias("b"), ["source", *TILE_COLUMNS])
        .filter(F.when(is_candidate, edits).isNotNull())
        .select("b.rank", F.col("a.rank").alias("source"), edits.alias("edits"))
    )
    return store(select_earliest_source(matches))


def _earliest_verified(
    pairs: DataFrame, lines: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """For each ``rank``, return the earliest ``source`` within the edit limit and its ``edits``."""
    window = Window.partitionBy("rank").orderBy("source")
    pending = store(pairs.distinct().withColumn("n", F.row_number().over(window)))
    batch_filters = [
        _BATCH_FILTERS[0],
        *(cond for cond in _BATCH_FILTERS[1:] if not pending.filter(cond).isEmpty()),
    ]
    texts = lines.select("rank", "line")
    limit = tolerance.limit(F.greatest(F.length("line"), F.length("other")))
    edits = distance_within(F.col("line"), F.col("other"), limit)
    results = []
    for batch_filter in batch_filters:
        matches = (
            pending.filter(batch_filter)
            .join(hint_shuffle_hash(texts.toDF("source", "other")), "source")
            .join(hint_shuffle_hash(texts), "rank")
            # A filter would be pushed below a plain projection and recompute the distance.
            .select("rank", "source", F.explode(F.array(edits)).alias("edits"))
            .dropna()
        )
        results.append(store(select_earliest_source(matches)))
        pending = pending.join(hint_shuffle_hash(results[-1]), "rank", "left_anti")
    return union_by_name(results)


def _filter_by_ranks(lines: DataFrame, ranks: DataFrame) -> DataFrame:
    return lines.join(hint_shuffle_hash(ranks.distinct()), "rank", "left_semi")


def _length_class(size: Column) -> Column:
    return F.log(_LENGTH_CLASS_RATIO, size).cast("int")


def _explode_range(first: Column, last: Column, step: int = 1) -> Column:
    return F.explode(F.sequence(first, last, F.lit(step)))


def _int_div(dividend: Column, by: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(by)).cast("int")
