"""SentencePiece sampling and decoding for subword regularisation (Kudo, 2018).

A text's lattice has a node at each byte boundary and an edge for each matching piece. Forward
filtering sums the weights of all paths into each node. Backward sampling then starts at the last
node and picks each edge in proportion to its share of that sum, which samples full paths exactly.

The lattice splits into independent chunks wherever no piece spans two adjacent bytes. Chunks are
deduplicated before the forward pass, which is vectorised across the batch. A long chunk would be a
straggler, so it is processed separately, with the same random draws and the same result.
"""

import math
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm import batches
from claimlens.llm.vocabulary import Vocabulary

SMOOTHING = 0.5

# Longer texts are split across several lattices to bound memory usage.
_LATTICE_BYTES = 2 << 20
# Longer chunks ("runs"), such as gene sequences or padding, are processed individually.
_RUN_BYTES = 1024


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, smoothing: float = SMOOTHING, seed: int = 0
) -> DataFrame:
    """Add or replace ``piece_ids``, a sampled segmentation of the full ``text`` keyed by ``doc_id``.

    The result is deterministic for a given id, text and ``seed``, regardless of partitioning or
    task retries. Change ``seed`` for each epoch. A null id is a valid key. Null text returns null,
    and empty text returns an empty array.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    return docs.withColumn(
        "piece_ids", encode(F.col("text"), key, vocabulary, smoothing)
    )


def encode(
    text: Column, key: Column, vocabulary: Vocabulary, smoothing: float = SMOOTHING
) -> Column:
    """Encode ``text`` as sampled piece ids, using the long column ``key`` as the random seed.

    Segmentations are weighted by their probability raised to ``smoothing``, which must be positive.
    Larger values favour the best segmentation. The text is not normalised, but the usual leading
    space is added. Out-of-vocabulary characters use byte fallback.
    """
    if smoothing <= 0:
        raise ValueError(f"The smoothing must be positive, not {smoothing}")
    return batches.map_slices(
        partial(_encode, vocabulary, smoothing),
        F.struct(text.alias("text"), key.cast("long").alias("key")),
        "array<int>",
        lambda rows: batches.byte_lengths(rows.field("text")),
    )


def decode(piece_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to the exact text passed to :func:`encode`. Null input returns null.

    Control ids are skipped. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    return batches.map_slices(
        partial(_decode, vocabulary),
        piece_ids,
        "string",
        lambda ids: 4 * batches.list_lengths(ids),
    )


class Lattice:
    """Forward-filtered lattices for a batch of byte strings, with nodes numbered consecutively."""

    def __init__(self, chunks: pa.Array, vocabulary: Vocabulary, smoothing: float):
        self.vocabulary = vocabulary
        self.weights = smoothing * vocabulary.scores
        data, offsets = batches.flatten_to_bytes(chunks)
        self.sizes = sizes = np.diff(offsets)
        start_nodes = offsets[:-1] + np.arange(len(sizes))
        self.lasts = start_nodes + sizes

        # A node's incoming edges are the suffixes of its longest piece. Start nodes have none.
        self.longest = np.full(len(data) + len(sizes), -1)
        max_lengths = batches.concat_ranges(np.ones_like(sizes), sizes)
        self.longest[batches.concat_ranges(start_nodes + 1, sizes)] = (
            vocabulary.longest_pieces(data, max_lengths)
        )

        self.log_sums = np.zeros(len(self.longest))
        is_long = sizes > _RUN_BYTES
        self._filter_together(start_nodes[~is_long], sizes[~is_long])
        for first, last in zip(start_nodes[is_long], self.lasts[is_long]):
            self._filter_run(first, last)

    def _filter_together(self, start_nodes: np.ndarray, sizes: np.ndarray) -> None:
        start_nodes = start_nodes[np.argsort(-sizes)]
        active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        for step, count in enumerate(active_counts.tolist(), 1):
            self._filter(start_nodes[:count] + step)

    def _filter_run(self, first: int, last: int) -> None:
        """Forward-filter one chunk with scalars, which are much faster than arrays for one node."""
        longest = self.longest[first + 1 : last + 1]
        incoming_edges = {}
        for piece in np.unique(longest).tolist():
            edges = self.vocabulary.endings[: self.vocabulary.n_endings[piece], piece]
            lengths = self.vocabulary.lengths[edges]
            weights = self.weights[edges]
            incoming_edges[piece] = list(zip(lengths.tolist(), weights.tolist()))
        log_sums = array("d", [0.0])
        for piece in memoryview(longest):
            scores = [
                log_sums[-length] + weight for length, weight in incoming_edges[piece]
            ]
            max_score = max(scores)
            log_sums.append(
                max_score
                + math.log(sum([math.exp(score - max_score) for score in scores]))
            )
        self.log_sums[first : last + 1] = log_sums

    def _filter(self, nodes: np.ndarray) -> None:
        longest = self.longest[nodes]
        edges = self.vocabulary.endings[
            : self.vocabulary.n_endings[longest].max()
        ].take(longest, 1)
        scores = self._through(nodes, edges)
        max_scores = scores.max(axis=0)
        self.log_sums[nodes] = max_scores + np.log(
            np.exp(scores - max_scores).sum(axis=0)
        )

    def _through(self, nodes: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Return the log of the total weight of paths that reach ``nodes`` via ``edges``."""
        return (
            self.log_sums[nodes - self.vocabulary.lengths[edges]] + self.weights[edges]
        )

    def walk(
        self, chunk_ids: np.ndarray, positions: np.ndarray, base_seeds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Backward-sample chunks ending at ``positions``, yielding piece end positions and ids."""
        is_long = self.sizes[chunk_ids] > _RUN_BYTES
        yield from map(
            self._walk_run, chunk_ids[is_long], positions[is_long], base_seeds[is_long]
        )
        nodes = self.lasts[chunk_ids[~is_long]]
        positions = positions[~is_long]
        base_seeds = base_seeds[~is_long]
        while len(nodes):
            edges = self._draw_edges(nodes, base_seeds + positions)
            yield positions, edges
            lengths = self.vocabulary.lengths[edges]
            nodes = nodes - lengths
            positions = positions - lengths
            active = np.flatnonzero(self.longest[nodes] >= 0)
            nodes = nodes[active]
            positions = positions[active]
            base_seeds = base_seeds[active]

    def _walk_run(
        self, chunk_id: int, place: int, base_seed: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample an incoming edge for every node of a chunk at once, then backtrack from its end."""
        offsets_from_end = np.arange(self.sizes[chunk_id])
        positions = place - offsets_from_end
        edges = self._draw_edges(
            self.lasts[chunk_id] - offsets_from_end, base_seed + positions
        )
        lengths = self.vocabulary.lengths[edges].tolist()
        visited = array("q")
        offset = 0
        while offset < len(lengths):
            visited.append(offset)
            offset += lengths[offset]
        return positions[visited], edges[visited]

    def _draw_edges(self, nodes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Pick an incoming edge for each node by inverse transform sampling with its seed."""
        sampled = self.longest[nodes]
        draws = _splitmix64(seeds) * 2.0**-64
        pending, edges = np.arange(len(nodes)), sampled
        while len(pending):
            draws = draws - np.exp(self._through(nodes, edges) - self.log_sums[nodes])
            suffixes = self.vocabulary.endings[1][edges]
            active = np.flatnonzero((draws >= 0) & (suffixes >= 0))
            pending = pending[active]
            nodes = nodes[active]
            draws = draws[active]
            edges = suffixes[active]
            sampled[pending] = edges
        return sampled


def _encode(vocabulary: Vocabulary, smoothing: float, rows: pa.StructArray) -> pa.Array:
    texts = rows.field("text").cast(pa.string())
    prefixed_texts = pc.if_else(
        pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
    )
    data, offsets = batches.flatten_to_bytes(prefixed_texts)

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joins[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    # Seed each draw from the row's key and the offset in the row, so batching cannot affect it.
    row_seeds = _splitmix64(rows.field("key").fill_null(0).to_numpy()).view(np.int64)
    base_seeds = np.repeat(
        row_seeds - offsets[:-1], np.diff(np.searchsorted(boundaries, offsets))
    )
    piece_by_end = np.full(len(data) + 1, -1, np.int32)
    for chunk_slice in batches.slice_by_size(np.diff(boundaries), _LATTICE_BYTES):
        chunks = pc.dictionary_encode(
            batches.to_binary_array(data, boundaries)[chunk_slice]
        )
        lattice = Lattice(chunks.dictionary, vocabulary, smoothing)
        for positions, edges in lattice.walk(
            chunks.indices.to_numpy(),
            boundaries[1:][chunk_slice],
            base_seeds[chunk_slice],
        ):
            piece_by_end[positions] = edges

    ends = np.flatnonzero(piece_by_end >= 0)
    return batches.lists(
        piece_by_end[ends], np.searchsorted(ends, offsets, "right"), texts.is_null()
    )


def _splitmix64(indices: np.ndarray) -> np.ndarray:
    """Return the values of the SplitMix64 sequence at the given indices."""
    mixed = indices.view(np.uint64) * 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def _decode(vocabulary: Vocabulary, rows: pa.ListArray) -> pa.Array:
    ids = rows.flatten().fill_null(-1).to_numpy()
    unknown_id = len(vocabulary.pieces) - 1
    pieces = vocabulary.pieces.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    data, offsets = batches.flatten_to_bytes(pieces)
    row_bytes = batches.to_binary_array(
        data, offsets[batches.sizes_to_offsets(batches.list_lengths(rows))]
    )
    texts = [
        row.decode(errors="replace").removeprefix(" ") for row in row_bytes.to_pylist()
    ]
    return pa.array(
        texts, pa.string(), mask=rows.is_null().to_numpy(zero_copy_only=False)
    )
