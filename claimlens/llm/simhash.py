"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm import batches
from claimlens.llm.columns import document_key, document_sort_key, unique_column_name
from claimlens.llm.components import connected_components
from claimlens.llm.steps import store
from claimlens.llm.vantage import find_spanning_edges
from claimlens.operators.joins import lookup_dimension

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Words in a shingle are joined by
    spaces, and duplicate shingles count each time. A text with fewer than ``shingle_words`` words
    forms a single shingle. Returns 0 for null text or text with no words.
    """
    return batches.map_slices(
        partial(_compute_fingerprints, shingle_words), text, "long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components by fingerprint similarity.

    Two fingerprints are linked if their Hamming distance is at most ``max_distance``. Returns one
    row per input row with ``doc_key``, ``doc_id``, ``fingerprint``, ``root`` (the group's minimum
    fingerprint) and ``component_id`` (its minimum id, or null if all its ids are null). Sharing an
    id does not link rows. Null and empty texts have fingerprint 0 and are linked like any other.
    Texts are never truncated, and other columns are ignored.
    """
    fingerprints_df = store(
        docs.select(
            document_key().alias("doc_key"),
            "doc_id",
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = store(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots_df = connected_components(find_spanning_edges(distinct_df, max_distance))
    members_df = distinct_df.join(
        roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    component_ids_df = store(
        members_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    groups_df = members_df.join(component_ids_df, "root")
    return fingerprints_df.join(groups_df, "fingerprint").select(
        *fingerprints_df.columns, "root", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the lowest id is kept (nulls last). Ties between different texts are broken by
    hash, and an arbitrary row is kept among those with the same id and text.
    """
    canonical_df = store(
        near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("root", "doc_key", "doc_id")
        .agg(F.count("*").alias("copies"))
        .groupBy("root")
        .agg(F.min(document_sort_key(F.col("doc_key"), "copies")).alias("keeper"))
        .select("keeper.doc_key", "keeper.copies")
    )
    key_col = unique_column_name(docs, "doc_key")
    count_col = unique_column_name(docs, "copies")
    keyed_df = docs.withColumn(key_col, document_key())
    canonical_df = canonical_df.toDF(key_col, count_col)
    unique_df = keyed_df.join(
        canonical_df.filter(f"{count_col} = 1"), key_col, "left_semi"
    )
    duplicate_keys_df = store(canonical_df.filter(f"{count_col} > 1"))
    duplicates_df = lookup_dimension(
        keyed_df, duplicate_keys_df, key_col, count_col
    ).filter(F.isnotnull(count_col))
    return unique_df.drop(key_col).union(
        duplicates_df.dropDuplicates([key_col]).drop(key_col, count_col)
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = batches.Words(pc.ascii_lower(texts))
    # Normalize to one space after each word so that every shingle is a slice of the same buffer.
    data = words.data.copy()
    keep_mask = words.inside.copy()
    data[words.ends], keep_mask[words.ends] = ord(" "), True
    buffer = data[keep_mask].tobytes()
    offsets = batches.sizes_to_offsets(words.ends - words.starts + 1)

    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    row_ids = batches.parent_indices(shingle_counts)
    starts = batches.concat_ranges(words.firsts[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, words.firsts[row_ids + 1])
    hashes = np.empty(len(starts), "<u8")
    for chunk in batches.slice_by_size(ends - starts, batches.SLICE_BYTES):
        slices = map(
            slice, offsets[starts[chunk]].tolist(), (offsets[ends[chunk]] - 1).tolist()
        )
        digests = map(
            xxhash.xxh64_intdigest, map(buffer.__getitem__, slices), repeat(HASH_SEED)
        )
        hashes[chunk] = np.fromiter(digests, np.uint64)

    byte_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    majority = np.empty((len(texts), 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            row_ids * 256 + values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority[:, byte_index] = np.packbits(
            2 * (histogram.astype(float) @ byte_bits) > shingle_counts[:, None]
        )
    return pa.array(majority.view("<i8").ravel())
