"""Positional inverted index with phrase and proximity search.

The index is partitioned by document. Each row is a *segment* holding the postings for a few
megabytes of text, with word positions numbered consecutively across its documents. The segment size
bounds every posting list, even for frequent terms, and neither indexing nor search shuffles
postings.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import batches
from claimlens.llm.columns import document_key

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# ``positions`` concatenates the sorted posting list of each term; ``counts`` holds their lengths.
SEGMENT_SCHEMA = (
    "terms array<string>, counts array<int>, positions array<int>,"
    " documents array<struct<doc_key binary, doc_id long, n_words long>>"
)
MATCH_SCHEMA_TEMPLATE = (
    "doc_key binary, doc_id long, item_id {}, start long, end long, exact boolean"
)

# Tuned for large rows. Sorted posting lists compress well with Parquet v2 delta encodings.
_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

# Number of window words or candidate start positions that a search holds in memory at once.
_CHUNK_SIZE = 1 << 20


def write_index(
    docs: DataFrame, path: str, segment_bytes: int = batches.BATCH_BYTES
) -> None:
    """Write an index of all ``docs`` to a new directory. Documents never span segments."""

    def build_segments(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for row_slice in batches.slice_by_size(
                batches.byte_lengths(batch["text"]), segment_bytes
            ):
                yield _build_segment(batch[row_slice])

    batches.limit_arrow_batch_size(docs.sparkSession)
    keyed_docs = docs.select(
        document_key().alias("doc_key"), F.col("doc_id").cast("long"), "text"
    )
    keyed_docs.mapInArrow(build_segments, SEGMENT_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_index(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more indexes into a single DataFrame."""
    return spark.read.schema(SEGMENT_SCHEMA).parquet(*paths)


def search(
    index: DataFrame,
    items: DataFrame,
    window_words: int,
    slop: int = 0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Search the index for sliding windows of words from ``items`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches where its words appear in order, with at most ``slop`` intervening words in total.
    Each result row is a span of word positions from ``start`` to ``end`` that merges one item's
    overlapping matches in a document. ``exact`` phrase and proximity matches are merged separately.

    Items are broadcast to the executors in blocks of about ``block_bytes``, and the index is
    scanned once per block.
    """
    if window_words < 1 or slop < 0:
        raise ValueError(
            "A window needs at least one word, and the slop cannot be negative"
        )
    spark = index.sparkSession
    batches.limit_arrow_batch_size(spark)
    items = items.select("item_id", "text").filter("text <> ''").distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    n_blocks = total_bytes // block_bytes + 1
    schema = MATCH_SCHEMA_TEMPLATE.format(
        items.schema["item_id"].dataType.simpleString()
    )

    def search_block(block_id: int) -> DataFrame:
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        # Broadcast only the fields, since a broadcast does not serialise class definitions.
        windows = spark.sparkContext.broadcast(
            vars(Windows.of(block.toArrow(), window_words))
        )

        def scan_segments(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in record_batches:
                for row_idx in range(len(batch)):
                    segment = Segment(
                        *(column[row_idx].values for column in batch.columns)
                    )
                    yield segment.matches(Windows(**windows.value), slop)

        return index.mapInArrow(scan_segments, schema)

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


@dataclass
class Windows:
    """The distinct sliding windows of a batch of items.

    Row ``i`` of ``words`` is a window from the item at index ``items[i]``. It holds indices into
    ``terms``, padded with -1 if the item is shorter than the window.
    """

    item_ids: pa.Array
    terms: pa.Array
    items: np.ndarray
    words: np.ndarray

    @staticmethod
    def of(items: pa.Table, window_words: int) -> "Windows":
        words = _tokenize(items["text"].combine_chunks())
        terms, term_ids = _terms(words)
        window_counts = np.maximum(
            words.counts - window_words + 1, np.minimum(words.counts, 1)
        )
        starts = batches.concat_ranges(words.firsts[:-1], window_counts)
        item_idx = batches.parent_indices(window_counts)
        rows = np.full((len(starts), 1 + window_words), -1, np.int32)
        rows[:, 0] = item_idx
        for offset in range(window_words):
            in_bounds = starts + offset < words.firsts[item_idx + 1]
            rows[in_bounds, 1 + offset] = term_ids[starts[in_bounds] + offset]
        rows = np.unique(rows, axis=0)
        return Windows(
            items["item_id"].combine_chunks(), terms, rows[:, 0], rows[:, 1:]
        )


class Segment:
    """A searchable in-memory representation of one index row."""

    def __init__(
        self,
        terms: pa.Array,
        counts: pa.Array,
        positions: pa.Array,
        documents: pa.Array,
    ):
        self.terms, self.documents = terms, documents
        self.counts = counts.to_numpy()
        self.positions = positions.to_numpy()
        self.lists = batches.sizes_to_offsets(self.counts)
        self.firsts = batches.sizes_to_offsets(documents.field("n_words").to_numpy())
        # Pack all posting lists into one sorted array, ending in a sentinel larger than any entry.
        self.postings = np.append(
            batches.parent_indices(self.counts) << 33 | self.positions, 1 << 62
        )

    def matches(self, windows: Windows, slop: int) -> pa.RecordBatch:
        """Return the :func:`search` results for this segment."""
        local_term_ids = (
            pc.index_in(windows.terms, self.terms.cast(pa.string()))
            .fill_null(-2)
            .to_numpy()
        )
        local_term_ids = np.append(local_term_ids, -1)
        spans = np.empty((3, 0), np.int64)
        for chunk in batches.slice_by_size(
            np.full(len(windows.words), windows.words.shape[1]), _CHUNK_SIZE
        ):
            words = local_term_ids[windows.words[chunk]]
            items = windows.items[chunk]
            has_all_terms = (words != -2).all(axis=1)
            words = words[has_all_terms]
            items = items[has_all_terms]
            for window_idx, start, end in self._occurrences(words, slop):
                is_exact = end - start == (words >= 0).sum(axis=1)[window_idx]
                spans = _merge_overlapping_spans(
                    np.hstack((spans, [2 * items[window_idx] + is_exact, start, end]))
                )
        label, start, end = spans
        doc_idx = self._document_at(start)
        doc_metadata = self.documents.take(doc_idx)
        return pa.record_batch(
            {
                "doc_key": doc_metadata.field("doc_key"),
                "doc_id": doc_metadata.field("doc_id"),
                "item_id": windows.item_ids.take(label // 2),
                "start": start - self.firsts[doc_idx],
                "end": end - self.firsts[doc_idx],
                "exact": label % 2 == 1,
            }
        )

    def _occurrences(
        self, words: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the window index, start and end of each match, in chunks of bounded size.

        Subtracting a term's offset in the window from its posting list gives candidate starts.
        Candidates come from the rarest term and are filtered by the other terms, rarest first.
        """
        term_freqs = np.where(
            words >= 0, self.counts[words], len(self.postings)
        ).astype(np.int64)
        offsets_by_freq = np.argsort(term_freqs, axis=1)
        candidate_counts = term_freqs.min(axis=1)
        for chunk in batches.slice_by_size(candidate_counts * (slop + 1), _CHUNK_SIZE):
            window_idx = np.arange(chunk.start, chunk.stop)
            rarest_terms = words[window_idx, offsets_by_freq[window_idx, 0]]
            positions = self.positions[
                batches.concat_ranges(self.lists[rarest_terms], candidate_counts[chunk])
            ]
            window_idx = np.repeat(window_idx, candidate_counts[chunk])
            start = (positions - offsets_by_freq[window_idx, 0])[:, None] - np.arange(
                slop + 1
            )
            candidates = np.unique((window_idx[:, None] << 32 | start)[start >= 0])
            window_idx = candidates >> 32
            start = candidates & 0xFFFFFFFF
            for offsets in offsets_by_freq.T[1:]:
                term = words[window_idx, offsets[window_idx]]
                expected_pos = start + offsets[window_idx]
                within_slop = (term < 0) | (
                    self._next(term, expected_pos) <= expected_pos + slop
                )
                window_idx = window_idx[within_slop]
                start = start[within_slop]
            yield self._in_order(words, window_idx, start, slop)

    def _in_order(
        self, words: np.ndarray, window_idx: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Keep candidates whose words appear in order, within ``slop`` and in a single document."""
        end, length = start, 0
        for terms in words.T:
            term = terms[window_idx]
            end = np.where(
                term >= 0, np.minimum(self._next(term, end) + 1, 1 << 32), end
            )
            length += term >= 0
        is_match = (self._next(words[window_idx, 0], start) == start) & (
            end - start <= length + slop
        )
        is_match &= end <= self.firsts[self._document_at(start) + 1]
        return window_idx[is_match], start[is_match], end[is_match]

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``position``, or a large value if none."""
        base = term.astype(np.int64) << 33
        return self.postings[np.searchsorted(self.postings, base + position)] - base

    def _document_at(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, position, side="right") - 1


def _tokenize(texts: pa.Array) -> batches.Words:
    return batches.Words(pc.ascii_lower(texts), SEPARATORS)


def _terms(words: batches.Words) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``words``, returning the distinct terms and each word's term id."""
    encoded = pc.dictionary_encode(words.strings())
    return (
        encoded.dictionary.cast(pa.binary()).view(pa.string()),
        encoded.indices.to_numpy(),
    )


def _build_segment(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = _tokenize(docs["text"])
    terms, term_ids = _terms(words)
    postings = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
    columns = {
        "terms": terms,
        "counts": np.bincount(term_ids).astype(np.int32),
        "positions": postings.astype(np.int32),
        "documents": pa.StructArray.from_arrays(
            [docs["doc_key"], docs["doc_id"], words.counts],
            ["doc_key", "doc_id", "n_words"],
        ),
    }
    return pa.record_batch(
        {
            name: batches.lists(array, np.array([0, len(array)]))
            for name, array in columns.items()
        }
    )


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans that share a label. The three rows are labels, starts and ends."""
    label, start, end = spans[:, np.lexsort((spans[1], spans[0]))]
    running_max_end = np.maximum.accumulate(label << 32 | end)
    group_starts = np.flatnonzero(
        (label << 32 | start) >= np.append(0, running_max_end)[:-1]
    )
    return np.array(
        [
            label[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )
