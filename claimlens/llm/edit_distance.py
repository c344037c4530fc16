"""Column expressions for bounded edit distance and a cheap lower bound on it.

An edit is the insertion, deletion or substitution of one code point.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.llm.columns import let

# The band of 2 * limit + 1 diagonals plus its carry bit must fit in a signed long.
MAX_BANDED_DISTANCE = 30

# Bytes per character in UTF-32, whose fixed width allows random access without a scan.
_CHAR_BYTES = 4

# Maximum length for Spark's built-in levenshtein, which is compiled but quadratic in the length.
_SHORT_CHARS = 200


def character_sketch(text: Column) -> Column:
    """Compute a 64-bit sketch of ``text`` in which a single edit flips at most two bits.

    Counts of 32 character buckets are stored modulo 4 in Gray code, one bit in each 32-bit half.
    """

    def increment(sketch: Column, bucket: Column) -> Column:
        is_odd = F.getbit(sketch, bucket) != F.getbit(sketch, bucket + 32)
        bit = F.when(is_odd, bucket + 32).otherwise(bucket)
        return sketch.bitwiseXOR(F.call_function("shiftleft", _long_literal(1), bit))

    buckets = F.transform(
        _to_char_array(text), lambda character: F.ascii(character).bitwiseAND(31)
    )
    return F.aggregate(buckets, _long_literal(0), increment)


def banded_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the edit distance, or null if it exceeds ``limit`` or either input is null."""
    if not 0 <= limit <= MAX_BANDED_DISTANCE:
        raise ValueError(
            f"The limit must be from 0 to {MAX_BANDED_DISTANCE}, not {limit}"
        )
    texts = F.when(F.length(left) >= F.length(right), F.array(left, right))
    char_arrays = F.transform(texts.otherwise(F.array(right, left)), _to_char_array)
    trimmed = let(
        let(char_arrays, _strip_prefix_and_reverse), _strip_prefix_and_reverse
    )
    return F.when(
        F.abs(F.length(left) - F.length(right)) <= limit,
        let(trimmed, lambda pair: _myers_distance(pair[0], pair[1], limit)),
    )


def distance_within(left: Column, right: Column, limit: Column) -> Column:
    """Return the edit distance like :func:`banded_distance`, with a per-row limit of any size.

    For long strings, the cost is quadratic in the number of edits rather than in the length.
    """
    encoded = [F.array(F.encode(text, "UTF-32")) for text in (left, right)]

    def compute_distance(max_edits: Column) -> Column:
        builtin_distance = F.call_function("levenshtein", left, right, max_edits)
        ukkonen_distance = let(
            F.length(right) - F.length(left),
            lambda length_diff: F.zip_with(
                *encoded, lambda a, b: _ukkonen_distance(a, b, length_diff, max_edits)
            )[0],
        )
        return F.when(F.length(left) <= _SHORT_CHARS, builtin_distance).otherwise(
            ukkonen_distance
        )

    return F.when(
        F.abs(F.length(left) - F.length(right)) <= limit,
        let(
            let(limit, compute_distance),
            lambda edits: F.when(edits.between(0, limit), edits),
        ),
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length in characters of the longest common prefix of two strings."""
    return _first_difference(_to_char_array(left), _to_char_array(right)) - 2


def _first_difference(left: Column, right: Column) -> Column:
    """Return the 1-based index of the first mismatch, or the size plus one for equal arrays."""
    is_equal = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return F.array_position(F.concat(is_equal, F.array(F.lit(False))), False).cast(
        "int"
    )


def _to_char_array(text: Column) -> Column:
    """Split ``text`` into characters, with a leading space as a sentinel.

    Without the sentinel, an empty string would split into a single empty element.
    """
    return F.split(F.concat(F.lit(" "), text), "")


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix from two arrays and reverse them, preserving their edit distance."""
    return let(
        _first_difference(pair[0], pair[1]),
        lambda start: F.transform(
            pair, lambda xs: F.reverse(F.slice(xs, start, F.size(xs)))
        ),
    )


def _ukkonen_distance(
    a: Column, b: Column, length_diff: Column, limit: Column
) -> Column:
    """Compute the edit distance of UTF-32 strings with Ukkonen's (1985) diagonal algorithm.

    ``front`` holds the furthest offset in ``a`` reachable within ``edits`` on each diagonal of the
    distance matrix. Diagonals are pruned if the remaining edits cannot reach the final cell, which
    lies on diagonal ``length_diff``.
    """

    def make_state(frontier: Column, edits: Column) -> Column:
        return F.struct(frontier.alias("front"), edits.alias("edits"))

    def min_diagonal(edits: Column) -> Column:
        return F.greatest(-edits, length_diff - limit + edits)

    def is_complete(state: Column) -> Column:
        return F.get(
            state["front"], length_diff - min_diagonal(state["edits"])
        ) == F.length(a)

    def apply_edit(frontier: Column, i: Column) -> Column:
        next_offset = (
            F.greatest(F.get(frontier, i), F.get(frontier, i + 1)) + _CHAR_BYTES
        )
        return F.greatest(next_offset, F.get(frontier, i - 1), F.lit(0))

    def extend_match(offset: Column, shift: Column) -> Column:
        return F.least(
            offset + _common_extension_bytes(a, offset, b, offset + shift), F.length(a)
        )

    def advance_frontier(state: Column, edits: Column) -> Column:
        bounds = min_diagonal(edits), F.least(edits, length_diff + limit - edits)
        indices = F.sequence(
            *(bound - min_diagonal(state["edits"]) for bound in bounds)
        )
        starts = let(
            state["front"],
            lambda frontier: F.transform(indices, lambda i: apply_edit(frontier, i)),
        )
        shifts = F.sequence(
            *(bound * _CHAR_BYTES for bound in bounds), F.lit(_CHAR_BYTES)
        )
        next_state = make_state(F.zip_with(starts, shifts, extend_match), edits)
        return F.when(is_complete(state), state).otherwise(next_state)

    return F.aggregate(
        F.sequence(F.lit(0), limit),
        make_state(F.array().cast("array<int>"), F.lit(0)),
        advance_frontier,
        lambda state: F.when(is_complete(state), state["edits"]),
    )


def _common_extension_bytes(
    a: Column, a_offset: Column, b: Column, b_offset: Column
) -> Column:
    """Return the longest common extension, in bytes, of two UTF-32 strings at the given offsets.

    Uses exponential search: the step doubles while the strings match, then halves. Positions past
    the end of both strings compare equal.
    """
    max_level = F.length(F.bin(F.shiftright(F.length(a), 2))) - 1

    def is_match(matched: Column | int, step: Column | int) -> Column:
        return F.substring(a, a_offset + (matched + 1), step) == F.substring(
            b, b_offset + (matched + 1), step
        )

    def extend(matched: Column, level: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(_CHAR_BYTES), level)
        return F.when(
            (step <= matched) & is_match(matched, step), matched + step
        ).otherwise(matched)

    levels = F.concat(F.sequence(F.lit(0), max_level), F.sequence(max_level, F.lit(0)))
    match_length = F.aggregate(levels, F.lit(_CHAR_BYTES), extend)
    width = _CHAR_BYTES
    return (
        F.when(~is_match(0, width), 0)
        .when(~is_match(width, width), width)
        .otherwise(match_length)
    )


def _myers_distance(longer: Column, shorter: Column, limit: int) -> Column:
    """Compute banded edit distance with Myers' bit-vector algorithm, following Hyyrö (2003).

    In column ``j`` of the distance matrix, bit ``k`` represents row ``j - limit + k``. The state
    fields ``up`` and ``down`` (VP and VN) mark rows with a vertical delta of +1 and -1. ``edits``
    tracks the diagonal ending in the final cell, along which values never decrease.
    """
    width = 2 * limit + 1
    band_mask = (1 << width) - 1
    length_diff = F.size(longer) - F.size(shorter)

    def make_state(vp: Column, vn: Column, edits: Column) -> Column:
        return F.struct(vp.alias("up"), vn.alias("down"), edits.alias("edits"))

    def advance(state: Column, match_mask: Column) -> Column:
        vp, vn = state["up"], state["down"]
        carry_bits = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)

        def next_column(diag_zero: Column) -> Column:
            hp = vn.bitwiseOR(F.bitwise_not(diag_zero.bitwiseOR(vp)))
            hn = diag_zero.bitwiseAND(vp)
            shifted = F.shiftright(diag_zero, 1)
            return make_state(
                hn.bitwiseOR(F.bitwise_not(shifted.bitwiseOR(hp))).bitwiseAND(
                    band_mask
                ),
                shifted.bitwiseAND(hp),
                state["edits"] + 1 - F.getbit(diag_zero, length_diff + limit),
            )

        return let(
            carry_bits.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask),
            next_column,
        )

    def step(state: Column, j: Column) -> Column:
        bits = (
            F.when(
                F.get(longer, j + (k - limit)) == shorter[j], _long_literal(1 << k)
            ).otherwise(0)
            for k in range(width)
        )
        match_mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
        return F.when(state["edits"] > limit, state).otherwise(
            let(match_mask, lambda mask: advance(state, mask))
        )

    return F.aggregate(
        F.transform(shorter, lambda _, j: j),
        make_state(
            _long_literal(band_mask >> limit << limit), _long_literal(0), length_diff
        ),
        step,
        lambda state: F.when(state["edits"] <= limit, state["edits"]),
    )


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")
