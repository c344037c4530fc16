r"""Format conversations for training, with a loss mask over the assistant turns.

Each turn is serialized as ``<|im_start|>role\ntext<|im_end|>\n``. To prevent injection of turn
markers, a backslash is inserted after each ``<`` that precedes ``|`` or a backslash, and roles are
percent-encoded. Both encodings are reversible.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimlens.llm import batches
from claimlens.llm.columns import text_or_empty
from claimlens.llm.steps import store
from claimlens.operators.joins import lookup_dimension

TURN_START = "<|im_start|>"
ROLE_END = "\n"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

FORMATTED_SCHEMA = "text string, loss_spans array<struct<start long, end long>>"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (TURN_START, ROLE_END, TURN_END))), re.DOTALL
)


def format_conversations(turns: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    The result has ``conv_id``, a sortable ``part``, the formatted ``text`` and its ``loss_spans``.
    Turns 0 to ``turns_per_part - 1`` form one part. Longer conversations are split into multiple
    parts, which are formatted in parallel and can be concatenated in order to get the full text.
    ``is_whole`` is true for single-part conversations with a non-null id.

    Null roles and texts are treated as empty strings. Rows with a null ``conv_id`` form one
    conversation, and a null ``turn`` sorts last. Rows with duplicate turn numbers are all kept,
    ordered by role and then text. There is no limit on text length, and other columns are ignored.
    """
    blocks = turns.select(
        "conv_id",
        F.expr(f"coalesce(turn div {turns_per_part}, {2**63 - 1})").alias("block"),
        F.struct(
            "turn", text_or_empty("role").alias("role"), text_or_empty().alias("text")
        ).alias("message"),
    )
    is_long = (F.min("block") < F.max("block")) | (F.count("*") > turns_per_part)
    long_convs = store(
        blocks.groupBy("conv_id").agg(is_long.alias("is_long")).where("is_long")
    )
    keys = ("conv_id", "is_whole", "block")
    # Turn numbers may repeat, so split each block further by row count.
    row_index = F.row_number().over(Window.partitionBy(*keys).orderBy("message")) - 1
    return (
        lookup_dimension(blocks, long_convs, "conv_id", "is_long")
        .withColumn("is_whole", F.isnotnull("conv_id") & F.isnull("is_long"))
        .withColumn("rest", F.floor(row_index / turns_per_part))
        .groupBy(*keys, "rest")
        .agg(F.sort_array(F.collect_list("message")).alias("messages"))
        .withColumn("formatted", format_messages(F.col("messages")))
        .select(
            "conv_id",
            F.struct("block", "rest").alias("part"),
            "is_whole",
            "formatted.*",
        )
    )


def format_messages(messages: Column) -> Column:
    """Format an array of ``role`` and ``text`` structs as a ``FORMATTED_SCHEMA`` struct.

    Nulls are treated as empty.
    """

    def encode_role(message: Column) -> Column:
        return F.struct(
            F.url_encode(message["role"]).alias("role"), message["text"].alias("text")
        )

    return batches.map_slices(
        _format_batch, F.transform(messages, encode_role), FORMATTED_SCHEMA, _text_bytes
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into one ``(role, text)`` tuple per turn."""
    return [
        (unquote_plus(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def unescape(text: str) -> str:
    """Reverse the escaping applied to a turn's text during formatting."""
    return text.replace("<\\", "<")


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    r"""Compute counts and digests per formatted conversation, for validation against the source.

    ``turns_sha256`` hashes ``role\ntext\n`` across all turns. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text under the loss mask. A digest cannot be split across tasks, so all
    parts of a conversation stream through a single task, one batch in memory at a time.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in record_batches for row in batch.to_pylist())
        conversations = groupby(rows, itemgetter("conv_id"))
        results = (
            {"conv_id": key, **_compute_digests(group)} for key, group in conversations
        )
        while chunk := list(islice(results, 4096)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    single_part = formatted.where("is_whole")
    multi_part = formatted.where("NOT is_whole").repartition("conv_id")
    sorted_parts = multi_part.sortWithinPartitions("conv_id", "part")
    return single_part.mapInArrow(digest_partition, schema).union(
        sorted_parts.mapInArrow(digest_partition, schema)
    )


def _compute_digests(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in parse_turns(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _text_bytes(conversations: pa.ListArray) -> np.ndarray:
    offsets = batches.sizes_to_offsets(
        batches.byte_lengths(conversations.flatten().field("text"))
    )
    return np.diff(
        offsets[batches.sizes_to_offsets(batches.list_lengths(conversations))]
    )


def _format_batch(conversations: pa.ListArray) -> pa.Array:
    """Compute offsets for each turn's five segments and scatter their bytes into one buffer."""
    turns = conversations.flatten()
    n_turns = batches.list_lengths(conversations)
    roles, role_offsets = batches.flatten_to_bytes(turns.field("role"))
    texts, text_offsets = batches.flatten_to_bytes(turns.field("text"))

    # Find the bytes that need a leading backslash, ignoring matches that span two texts.
    escaped = np.flatnonzero(texts[:-1] == ord("<")) + 1
    escaped = escaped[
        np.isin(texts[escaped], list(b"|\\")) & ~np.isin(escaped, text_offsets)
    ]
    escapes_before = np.searchsorted(escaped, text_offsets)

    lengths = np.empty((len(turns), 5), np.int64)
    lengths[:, 0::2] = len(TURN_START), len(ROLE_END), len(TURN_END)
    lengths[:, 1] = np.diff(role_offsets)
    lengths[:, 3] = np.diff(text_offsets + escapes_before)
    segment_offsets = batches.sizes_to_offsets(lengths.ravel())
    starts = segment_offsets[:-1].reshape(-1, 5)

    buffer = pa.allocate_buffer(segment_offsets[-1])
    out = np.frombuffer(buffer, np.uint8)
    for column, marker in zip((0, 2, 4), (TURN_START, ROLE_END, TURN_END)):
        out[starts[:, [column]] + np.arange(len(marker))] = list(marker.encode())
    out[batches.concat_ranges(starts[:, 1], lengths[:, 1])] = roles
    positions = batches.concat_ranges(
        starts[:, 3] - escapes_before[:-1], np.diff(text_offsets)
    )
    positions += np.cumsum(np.bincount(escaped, minlength=len(texts)))
    out[positions] = texts
    out[positions[escaped] - 1] = ord("\\")

    row_offsets = segment_offsets[5 * batches.sizes_to_offsets(n_turns)]
    loss_turns = np.flatnonzero(
        pc.equal(turns.field("role"), TRAINED_ROLE).fill_null(False)
    )
    parent_rows = batches.parent_indices(n_turns)[loss_turns]
    continuations = np.flatnonzero(out & 0xC0 == 0x80)
    row_start, start, end = (
        pos - np.searchsorted(continuations, pos)
        for pos in (row_offsets[parent_rows], *starts[loss_turns, 3:].T)
    )
    spans = pa.StructArray.from_arrays(
        [start - row_start, end - row_start], ["start", "end"]
    )
    return pa.StructArray.from_arrays(
        [
            batches.to_binary_array(buffer, row_offsets)
            .cast(pa.binary())
            .view(pa.string()),
            batches.lists(
                spans, np.searchsorted(parent_rows, np.arange(len(row_offsets)))
            ),
        ],
        ["text", "loss_spans"],
    )
