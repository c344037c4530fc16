"""Character, word and line statistics used to score text quality."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.llm import batches

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from or have not
    der die das und den von zu mit ist des nicht ein eine auf im dem sich für als
    le la les de et un une du en que qui dans pour est pas sur par au
    el los las y del se por con no una su para es al lo
""".split()

# The byte values in each character class. Non-ASCII characters count as lowercase letters.
_CHARACTER_CLASSES = {
    "n_lower": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "n_upper": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_pauses": b".,;:?",
    "n_exclamations": b"!",
    "uncounted": batches.WHITE_SPACE + bytes(range(0x80, 0xC0)),
}
_SENTENCE_ENDS = list(b".!?\"')")

COUNT_FIELDS = (
    *list(_CHARACTER_CLASSES)[:-1],
    "word_chars",
    "n_words",
    "n_short_words",
    "n_stop_words",
    "n_distinct_words",
    "n_top_word",
    "n_echo_words",
    "n_repeat_words",
    "n_lines",
    "n_closed_lines",
    "n_dup_lines",
)

# Maps each metric to its (numerator, denominator) count fields.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "lower_share": ("n_lower", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "symbol_rate": ("n_symbols", "n_words"),
    "pause_rate": ("n_pauses", "n_words"),
    "exclamation_rate": ("n_exclamations", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "echo_share": ("n_echo_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "closed_line_share": ("n_closed_lines", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
METRIC_NAMES = ("n_words", *RATIOS)


def text_counts(text: Column) -> Column:
    """Compute a struct of ``COUNT_FIELDS`` over the full text. All counts are 0 for null text.

    Words are split on ASCII whitespace and compared exactly. ``word_chars`` counts their code
    points, and short words have at most three bytes. ``n_top_word`` is the frequency of the most
    common word, ``n_echo_words`` counts words equal to the previous word, and ``n_repeat_words``
    counts words in repeated trigrams. Blank lines are ignored. ``n_closed_lines`` counts lines with
    sentence-ending punctuation, and ``n_dup_lines`` counts duplicates of an earlier line.
    """
    return batches.map_slices(
        _compute_text_counts, text, ", ".join(f"{name} long" for name in COUNT_FIELDS)
    )


def compute_metrics(counts: Column) -> dict[str, Column]:
    """Compute the ``METRIC_NAMES`` metrics from a counts struct as doubles, treating 0/0 as 0."""
    ratios = {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {"n_words": counts["n_words"].cast("double"), **ratios}


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    words = batches.Words(texts)
    counts = _character_counts(words) | _word_counts(words) | _line_counts(words)
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _character_counts(words: batches.Words) -> dict[str, np.ndarray]:
    num_classes = len(_CHARACTER_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1, np.uint8)
    for class_id, class_bytes in enumerate(_CHARACTER_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    sizes = np.diff(words.offsets)
    bin_ids = np.repeat(np.arange(len(sizes)) * num_classes, sizes)
    bin_ids += np.frombuffer(words.data.tobytes().translate(byte_to_class), np.uint8)
    histogram = np.bincount(bin_ids, minlength=num_classes * len(sizes)).reshape(
        -1, num_classes
    )
    counts = dict(zip(_CHARACTER_CLASSES, histogram.T))
    return counts | {"word_chars": sizes - counts["uncounted"]}


def _word_counts(words: batches.Words) -> dict[str, np.ndarray]:
    def count_per_row(mask: np.ndarray) -> np.ndarray:
        return np.diff(batches.sizes_to_offsets(mask)[words.firsts])

    encoded = pc.dictionary_encode(words.strings())
    word_codes = encoded.indices.to_numpy()
    row_ids = batches.parent_indices(words.counts)
    stop_words = pa.array([word.encode() for word in STOP_WORDS], pa.large_binary())
    is_stop_word = pc.is_in(encoded.dictionary, stop_words).to_numpy(
        zero_copy_only=False
    )

    # Encode (row, word) pairs so that n-grams never match across rows.
    row_word_codes = batches.codes(row_ids << 32 | word_codes)
    top_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_word_counts, row_ids, np.bincount(row_word_codes)[row_word_codes])
    trigrams = batches.codes(
        batches.codes(row_word_codes[:-2] << 32 | row_word_codes[1:-1]) << 32
        | row_word_codes[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    in_repeated_trigram = np.zeros(len(row_word_codes), bool)
    in_repeated_trigram[repeat_starts[:, None] + np.arange(3)] = True
    return {
        "n_words": words.counts,
        "n_short_words": count_per_row(words.ends - words.starts <= 3),
        "n_stop_words": count_per_row(is_stop_word[word_codes]),
        "n_distinct_words": count_per_row(_is_first_occurrence(row_word_codes)),
        "n_top_word": top_word_counts,
        "n_echo_words": count_per_row(np.diff(row_word_codes, prepend=-1) == 0),
        "n_repeat_words": count_per_row(in_repeated_trigram),
    }


def _line_counts(words: batches.Words) -> dict[str, np.ndarray]:
    line_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    words_before = np.searchsorted(words.starts, line_offsets)
    nonblank_lines = np.flatnonzero(np.diff(words_before))
    row_ids = (
        np.searchsorted(words.offsets, line_offsets[nonblank_lines], side="right") - 1
    )
    line_codes = batches.codes(batches.to_binary_array(words.data, line_offsets))[
        nonblank_lines
    ]
    last_bytes = words.data[words.ends[words_before[nonblank_lines + 1] - 1] - 1]
    row_ids_by_field = {
        "n_lines": row_ids,
        "n_closed_lines": row_ids[np.isin(last_bytes, _SENTENCE_ENDS)],
        "n_dup_lines": row_ids[
            ~_is_first_occurrence(batches.codes(row_ids << 32 | line_codes))
        ],
    }
    return {
        name: np.bincount(ids, minlength=len(words.counts))
        for name, ids in row_ids_by_field.items()
    }


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each code from :func:`batches.codes`."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
