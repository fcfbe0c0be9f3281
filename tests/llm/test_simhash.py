"""Test SimHash fingerprints against a reference implementation and the index against an all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, shiftleft
from xxhash import xxh64_intdigest

from tests.llm.support import collect, documents, edge_case_documents, random_words
from tests.support import assert_same_rows, collect_tuples
from treadline.llm.gray_index import gray_rank, link_fingerprints
from treadline.llm.simhash import drop_near_duplicates, find_near_copies


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


def brute_force_edges(fingerprints: list[int], max_distance: int):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return [
        (fingerprints[a], fingerprints[b])
        for a, b in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    ]


def brute_force_near_duplicates(rows) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    components = reference_components(fingerprints, brute_force_edges(fingerprints, 3))
    min_doc_ids = {}
    for doc_id, bits in sorted(
        (doc_id, bits)
        for (doc_id, _), bits in zip(rows, fingerprints)
        if doc_id is not None
    ):
        min_doc_ids.setdefault(components[bits], doc_id)
    return [
        (doc_id, bits, min_doc_ids.get(components[bits]))
        for (doc_id, _), bits in zip(rows, fingerprints)
    ]


def test_neighbors_in_gray_order_differ_in_one_bit(spark):
    ranked_df = (
        spark.range(256)
        .select(shiftleft("id", 28).alias("bits"))
        .orderBy(gray_rank(col("bits")))
    )
    bits = ranked_df.toArrow()["bits"].to_numpy()
    assert set(np.bitwise_count(bits[1:] ^ bits[:-1])) == {1}


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(3, 4096), (3, 7), (6, 50), (1, 100)]
)
def test_index_components_match_brute_force(spark, max_distance, block_size):
    rng = random.Random(0)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}

    def flip_random_bits(bits: int, positions, max_flips: int) -> int:
        for position in rng.sample(positions, rng.randint(1, max_flips)):
            bits ^= 1 << position
        return bits

    for _ in range(300):
        bits = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(
                (bits := flip_random_bits(bits, range(64), max_distance + 1)) - 2**63
            )
    fingerprints |= {
        flip_random_bits(bits, range(0, 64, 5), 7) - 2**63 for _ in range(1500)
    }

    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": pa.array(list(fingerprints), pa.int64())})
    )
    edges = collect_tuples(link_fingerprints(fingerprints_df, max_distance, block_size))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_edges(list(fingerprints), max_distance)
    )
    assert block_size < len(fingerprints) or len(edges) < 2 * len(fingerprints)


def test_finds_and_drops_near_duplicates_with_edge_case_documents(spark):
    words = random_words(600, "original")
    rows = edge_case_documents()
    for i in range(40):
        words[i * 15] = "EDITED"
        rows.append((200 - i, "\n".join(words)))
    expected = brute_force_near_duplicates(rows)
    assert 1 < len({row[2] for row in expected[-40:]}) < 30

    actual = collect_tuples(find_near_copies(documents(spark, rows)))
    assert_same_rows(
        [(doc_id, bits % 2**64, component_id) for doc_id, bits, component_id in actual],
        expected,
    )
    retained_rows = {
        row
        for row, (doc_id, _, component_id) in zip(rows, expected)
        if doc_id == component_id
    }
    assert_same_rows(
        collect(drop_near_duplicates(documents(spark, rows)), "doc_id", "text"),
        retained_rows,
    )


def test_empty_input(spark):
    assert find_near_copies(documents(spark)).isEmpty()
