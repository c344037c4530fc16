"""An array-backed SentencePiece vocabulary for vectorized matching at every text position."""

import os
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"

# Marker that represents a space in the model's pieces.
_SPACE_MARKER = "▁"


class Vocabulary:
    """Maps token ids to their bytes and, for matchable pieces, their log probabilities.

    ``byte_ids`` are the byte-fallback token ids, used where no piece matches. Arrays indexed by id
    have a trailing sentinel entry so that -1 can represent no piece.
    """

    def __init__(
        self,
        pieces: Sequence[bytes],
        scores: Mapping[int, float],
        byte_ids: Sequence[int],
    ):
        self.pieces = pa.array([*pieces, "\ufffd".encode()], pa.large_binary())
        self.lengths = np.array([*map(len, pieces), 1])
        self.scores = np.full(len(pieces) + 1, -np.inf)
        self.scores[list(byte_ids)] = min(scores.values())
        self.scores[list(scores)] = list(scores.values())
        self.byte_ids = np.array(byte_ids)

        piece_to_id = {pieces[piece_id]: piece_id for piece_id in scores}
        self.levels = _build_suffix_trie(piece_to_id)
        # Column i lists piece i followed by every shorter piece that is its suffix, longest first.
        self.endings = np.full((len(self.levels) + 1, len(pieces) + 1), -1, np.int32)
        self.endings[0, :-1] = np.arange(len(pieces))
        # Whether a byte bigram occurs in any piece, indexed by 256 * first + second.
        self.joins = np.zeros(1 << 16, bool)
        for piece, piece_id in piece_to_id.items():
            suffix_ids = [
                piece_to_id[piece[i:]]
                for i in range(len(piece))
                if piece[i:] in piece_to_id
            ]
            self.endings[: len(suffix_ids), piece_id] = suffix_ids
            self.joins[[a << 8 | b for a, b in zip(piece, piece[1:])]] = True
        self.n_endings = (self.endings >= 0).sum(axis=0)

    def longest_pieces(self, data: np.ndarray, max_lengths: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece ending at each byte, up to ``max_lengths`` bytes."""
        longest_ids = self.byte_ids[data]
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        for depth, (keys, ids) in enumerate(self.levels):
            nodes = (
                pc.index_in(nodes << 8 | data[positions - depth], keys)
                .fill_null(-1)
                .to_numpy()
            )
            piece_ids = ids[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            longest_ids[positions[matched]] = piece_ids[matched]
            active = np.flatnonzero((nodes >= 0) & (max_lengths[positions] > depth + 1))
            positions = positions[active]
            nodes = nodes[active]
        return longest_ids


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a model with byte fallback, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Unigram scores are already log probabilities. BPE scores are only ranks, so BPE pieces are
    assigned probabilities inversely proportional to their rank (Zipf's law).
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, scores, byte_ids = [], {}, []
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            pieces.append(bytes.fromhex(piece[3:5]))
            byte_ids.append(piece_id)
        elif (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            pieces.append(b"")
        else:
            pieces.append(piece.replace(_SPACE_MARKER, " ").encode())
            scores[piece_id] = model.get_score(piece_id)
    if len(byte_ids) != 256:
        raise ValueError(
            f"{model_file} has no byte fallback, so it cannot spell every text"
        )
    if all(score.is_integer() for score in scores.values()):
        zipf_weights = 1 / np.arange(1, len(scores) + 1)
        scores = dict(zip(scores, np.log(zipf_weights / zipf_weights.sum())))
    return Vocabulary(pieces, scores, sorted(byte_ids, key=pieces.__getitem__))


def _build_suffix_trie(
    piece_to_id: Mapping[bytes, int],
) -> list[tuple[pa.Array, np.ndarray]]:
    """Build a trie of the reversed pieces, stored level by level.

    Each node has a key (256 * parent index + byte) and the id of the piece it completes, or -1.
    """
    levels, parents = [], {b"": 0}
    for depth in range(1, max(map(len, piece_to_id)) + 1):
        suffixes = sorted(
            {piece[-depth:] for piece in piece_to_id if len(piece) >= depth}
        )
        keys = pa.array([parents[s[1:]] << 8 | s[0] for s in suffixes], pa.int32())
        levels.append(
            (
                keys,
                np.array([*(piece_to_id.get(s, -1) for s in suffixes), -1], np.int32),
            )
        )
        parents = {s: i for i, s in enumerate(suffixes)}
    return levels
