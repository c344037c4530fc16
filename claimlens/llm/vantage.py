"""Exact Hamming-distance clustering of 64-bit fingerprints using vantage-point (VP) trees.

Each tree node splits fingerprints into those inside and outside a radius of its vantage point. By
the triangle inequality, close fingerprints can only be separated if both lie near that boundary.
Trees are used both to partition fingerprints into overlapping shards and to search within a shard.

Distances over all 64 bits concentrate around 32, so two thirds of all fingerprints lie within 4 of
any median, and replication in a single tree would multiply at every level. Sharding therefore uses
several trees over disjoint bit ranges, enough that a close pair differs by at most one bit in some
tree. Because each level also uses disjoint bits, the triangle bounds add up across levels: such a
pair crosses at most one boundary, and replication grows only linearly with depth.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.sampling import bounded_sample
from claimlens.llm.steps import TILE_COLUMNS, tile_grids, assign_tiles

FINGERPRINT_BITS = 64

_LEAF_SIZE = 128
_VANTAGE_TRIALS = 16


@dataclass(frozen=True)
class Ball:
    """A Hamming ball of ``radius`` around ``vantage``, measured over the bits in ``mask``."""

    vantage: int
    mask: int
    radius: int

    def excess(self, fingerprint: Column) -> Column:
        """Return the signed distance to the boundary: positive outside, negative inside."""
        diff_bits = fingerprint.bitwiseXOR(self.vantage).bitwiseAND(self.mask)
        return F.bit_count(diff_bits) - self.radius


@dataclass(frozen=True)
class ShardTree:
    """A partitioning tree with one ball per level.

    Equal fingerprints always share a shard. With ``overlap``, so do pairs that differ by one bit.
    """

    balls: tuple[Ball, ...]
    overlap: bool

    def place(self, fingerprint: Column) -> Column:
        """Return a struct of the fingerprint's ``leaf`` and the ``borders`` it must query across.

        Both are bitmasks with one bit per level. For neighbours on opposite sides of a boundary,
        only the inner one needs to be replicated to the other's shard.
        """
        leaf = borders = F.lit(0).cast("long")
        for level, ball in enumerate(self.balls):
            leaf += F.when(ball.excess(fingerprint) > 0, 1 << level).otherwise(0)
            if self.overlap:
                borders += F.when(ball.excess(fingerprint) == 0, 1 << level).otherwise(
                    0
                )
        return F.struct(leaf.alias("leaf"), borders.alias("borders"))


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    shard_rows: int = 2048,
    sample_rows: int = 4096,
) -> DataFrame:
    """Return edges spanning the connected components of pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized and have a unique, non-null long ``fingerprint`` column.
    Each shard emits fewer edges than it has members, regardless of how many pairs match. The trees
    are fitted on at most ``sample_rows`` rows, which affects partitioning but not the components.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"The distance must be from 0 to {FINGERPRINT_BITS - 1}, not {max_distance}"
        )
    fingerprints = fingerprints.select("fingerprint")
    row_count = fingerprints.count()
    sample = (
        bounded_sample(fingerprints, sample_rows, row_count)
        .toArrow()["fingerprint"]
        .to_numpy()
    )
    depth = math.ceil(math.log2(max(row_count / shard_rows, 1)))

    trees = fit_shard_trees(sample, max_distance, depth)
    placements = F.array(*(tree.place(F.col("fingerprint")) for tree in trees))
    sharded_df = (
        fingerprints.select(
            "fingerprint", F.posexplode(placements).alias("tree", "place")
        )
        .withColumn(
            "crossed", F.explode(F.lit([0, *(1 << level for level in range(depth))]))
        )
        .filter("(place.borders & crossed) = crossed")
        .selectExpr(
            "fingerprint",
            f"(place.leaf + crossed) * {FINGERPRINT_BITS} + tree AS shard",
            "crossed = 0 AS at_home",
        )
    )
    join_sides = sharded_df.filter("at_home"), sharded_df
    grids = tile_grids(*join_sides, "shard", 8 * shard_rows)
    points, queries = assign_tiles(*join_sides, "shard", "fingerprint", grids)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        values = tile["fingerprint"].to_numpy()
        is_point = tile["is_point"].to_numpy()
        return _spanning_forest(values[is_point], values[~is_point], max_distance)

    return (
        points.select(
            "shard", *TILE_COLUMNS, "fingerprint", F.lit(True).alias("is_point")
        )
        .union(queries.select("shard", *TILE_COLUMNS, "fingerprint", F.lit(False)))
        .groupBy("shard", *TILE_COLUMNS)
        .applyInArrow(find_tile_edges, "fingerprint long, linked long")
    )


def fit_shard_trees(
    sample: np.ndarray, max_distance: int, depth: int
) -> list[ShardTree]:
    """Fit trees of up to ``depth`` levels so that any pair within ``max_distance`` shares a shard.

    To be separated in every tree, a pair would need two differing bits per overlapping tree, plus
    one if the last tree is non-overlapping: ``max_distance + 1`` bits in total.
    """
    trees = []
    for tree_idx, bits in enumerate(
        np.array_split(np.arange(FINGERPRINT_BITS), max_distance // 2 + 1)
    ):
        levels = (
            np.array_split(bits, min(depth, len(bits))) if depth and len(sample) else []
        )
        balls = tuple(
            _find_balanced_split(sample, np.bitwise_or.reduce(1 << level))
            for level in levels
        )
        trees.append(ShardTree(balls, overlap=2 * tree_idx < max_distance))
    return trees


def find_close_pairs(
    points: np.ndarray, queries: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (point, query) pairs within ``max_distance``, batched by VP-tree leaf.

    ``points`` must be distinct.
    """
    stack = [(points, queries)]
    while stack:
        points, queries = stack.pop()
        if not len(points) or not len(queries):
            continue
        if len(points) <= _LEAF_SIZE:
            matches = np.flatnonzero(
                _hamming_distance(points[:, None], queries) <= max_distance
            )
            yield points[matches // len(queries)], queries[matches % len(queries)]
            continue
        vantage = points[len(points) // 2]
        point_dists = _hamming_distance(points, vantage)
        query_dists = _hamming_distance(queries, vantage)
        median = np.median(point_dists)
        inner = (
            points[point_dists < median],
            queries[query_dists < median + max_distance],
        )
        outer = (
            points[point_dists >= median],
            queries[query_dists >= median - max_distance],
        )
        stack += [inner, outer]


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _find_balanced_split(sample: np.ndarray, mask: np.int64) -> Ball:
    """Try every radius for a few vantage points and return the ball with the most even split."""
    candidates = []
    for vantage in sample[:_VANTAGE_TRIALS]:
        inside_counts = np.cumsum(
            np.bincount(_hamming_distance(sample & mask, vantage & mask))
        )
        imbalance = np.abs(2 * inside_counts - len(sample))
        candidates.append((imbalance.min(), int(vantage), int(imbalance.argmin())))
    _, vantage, radius = min(candidates)
    return Ball(vantage, int(mask), radius)


def _spanning_forest(
    points: np.ndarray, queries: np.ndarray, max_distance: int
) -> pa.Table:
    """Run union-find on a tile and link each non-root fingerprint to its component's minimum."""
    nodes = np.union1d(points, queries)
    roots = np.arange(len(nodes))
    for a, b in find_close_pairs(points, queries, max_distance):
        a = np.searchsorted(nodes, a)
        b = np.searchsorted(nodes, b)
        while (needs_merge := roots[a] != roots[b]).any():
            a = roots[a[needs_merge]]
            b = roots[b[needs_merge]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
    is_non_root = nodes[roots] != nodes
    return pa.table(
        {"fingerprint": nodes[is_non_root], "linked": nodes[roots[is_non_root]]}
    )
