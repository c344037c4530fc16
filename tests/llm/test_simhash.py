"""Test SimHash grouping, vantage-point trees and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from claimlens.llm import queries, simhash, vantage
from claimlens.llm.components import connected_components
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import make_df, collect_rows, read_table_rows, values


def compute_reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return sum(
        (2 * bits.count("1") > len(bits)) << 63 - n
        for n, bits in enumerate(zip(*hashes))
    )


def find_reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in fingerprints}
    for (a, x), (b, y) in combinations(fingerprints.items(), 2):
        if ((x ^ y) % 2**64).bit_count() <= max_distance and components[
            a
        ] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def generate_clustered_fingerprints(
    rng: random.Random, count: int, max_flips: int
) -> list[int]:
    """Generate distinct signed fingerprints, about half by flipping bits in an earlier one."""
    hashes = [0, 2**64 - 1]
    while len(hashes) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )
        hashes.append(
            rng.choice(hashes) ^ flip_mask
            if rng.random() < 0.5
            else rng.getrandbits(64)
        )
    return sorted({value - 2**63 for value in hashes})


@pytest.mark.parametrize(
    ("max_distance", "shard_rows"), [(4, 4), (4, 2048), (3, 30), (7, 100)]
)
def test_overlapping_shards_preserve_connected_components(
    spark, max_distance, shard_rows
):
    rng = random.Random(max_distance)
    dense_cluster = {12345 << 40 ^ rng.getrandbits(9) for _ in range(150)}
    hashes = sorted(
        {*generate_clustered_fingerprints(rng, 900, max_distance + 1), *dense_cluster}
    )
    df = make_df(
        spark, "fingerprint long", [{"fingerprint": value} for value in hashes]
    )
    roots = connected_components(
        vantage.find_spanning_edges(df, max_distance, shard_rows)
    )
    singletons = dict(zip(hashes, hashes))
    assert singletons | dict(
        values(roots, "node", "root")
    ) == find_reference_components(singletons, max_distance)


def test_vantage_point_tree_matches_brute_force():
    points = generate_clustered_fingerprints(random.Random(0), 700, 6)
    leaves = vantage.find_close_pairs(np.array(points), np.array(points[::2]), 4)
    actual = [pair for a, b in leaves for pair in zip(a.tolist(), b.tolist())]
    expected = [
        (a, b)
        for a in points
        for b in points[::2]
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    assert sorted(actual) == expected


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (7, 7),
        (5, None),
    ]
    edges_df = make_df(spark, "a long, b long", [{"a": a, "b": b} for a, b in edges])
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([*range(100, 200), 999], 100)
    assert dict(values(connected_components(edges_df), "node", "root")) == expected


def test_query_on_generated_documents(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    fingerprints = {
        row["doc_id"]: compute_reference_fingerprint(row["text"]) for row in rows
    }
    roots = find_reference_components(fingerprints, 4)
    assert len(set(roots.values())) < len(rows)
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert (
        sorted(map(tuple, queries.near_duplicates(spark, sample_dir).collect()))
        == expected
    )


def test_handles_edge_case_texts(spark):
    long_text = prose(random.Random(0), 300_000)
    texts = [
        None,
        "",
        " \n\v",
        "One",
        "ONE",
        "É é a b",
        "a b c d",
        "a\tb  c\r\nd e",
        long_text,
    ]
    result = simhash.near_duplicate_groups(
        add_conflicting_columns(documents(spark, enumerate(texts)))
    )
    rows = sorted(values(result, "doc_id", "fingerprint", "component_id"))
    assert [row[1] % 2**64 for row in rows] == [
        compute_reference_fingerprint(text) for text in texts
    ]
    assert [row[2] for row in rows] == [0, 0, 0, 3, 3, 5, 6, 7, 8]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (4, "a b"),
        (3, "A  B"),
        (3, "A  B"),
        (None, "a b"),
        (3, "other"),
        (None, "no id"),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*rows, (None, "no id"), (8, None), (9, "")])
    )
    deduplicated = collect_rows(simhash.drop_near_duplicates(docs))
    assert (
        conflicting_columns_preserved(deduplicated)
        and list(deduplicated[0]) == docs.columns
    )
    actual = sorted(((row["doc_id"], row["text"]) for row in deduplicated), key=str)
    assert actual == [(3, "A  B"), (3, "other"), (8, None), (None, "no id")]


def test_handles_empty_input(spark):
    assert collect_rows(simhash.drop_near_duplicates(documents(spark, []))) == []
