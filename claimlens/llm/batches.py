"""Helpers for processing text batches as flat byte arrays in NumPy-based operators."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\v\f\r"

# Limits memory use: intermediate arrays take tens of bytes per byte of text.
SLICE_BYTES = 1 << 20

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    size_func: Callable[[pa.Array], np.ndarray] = byte_lengths,
) -> Column:
    """Apply ``func`` as an Arrow UDF in slices of about ``SLICE_BYTES``, sized by ``size_func``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(size_func(batch), SLICE_BYTES):
                yield func(batch[row_slice])

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)(column)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield contiguous slices whose total size, excluding the last item, is below the target."""
    if len(sizes):
        split_indices = (
            np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // target_size)) + 1
        )
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_indices.tolist(), len(sizes)])
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in the flattened array, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent item's index for each position in the flattened array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets, treating nulls as empty."""
    _, offsets, data = (texts := texts.cast(pa.large_binary()).fill_null(b"")).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. Inverse of :func:`flatten_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.Array:
    """Build a list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def list_lengths(list_array: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(list_array).fill_null(0).to_numpy()


def codes(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based integers, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


class Words:
    """A batch of texts split into words on separator bytes, which must include ``\\n``.

    ``data`` holds the newline-terminated texts, and ``offsets`` their boundaries. ``starts`` and
    ``ends`` are the words' byte offsets in ``data``, and row ``i`` starts at word ``firsts[i]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.offsets = flatten_to_bytes(terminated_texts)
        word_byte_table = bytes(byte not in separators for byte in range(256))
        self.inside = np.frombuffer(
            self.data.tobytes().translate(word_byte_table), bool
        )
        boundaries = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.firsts = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.firsts)

    def strings(self) -> pa.Array:
        """Return all words in order as a binary array."""
        return to_binary_array(
            self.data[self.inside], sizes_to_offsets(self.ends - self.starts)
        )
