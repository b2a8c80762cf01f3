"""Tests for SimHash fingerprints, BK-trees and near-duplicate grouping against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from firmlink.llm import bk_trees
from firmlink.llm.bk_trees import Forest
from firmlink.llm.simhash import (
    MAX_TREE_SIZE,
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from tests.comparing import assert_same_rows, create_df, get_query_plan
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    seniority,
    split_words,
)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def is_within_hamming_radius(a: int, b: int, radius: int) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= radius


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def make_clustered_values(count: int) -> list[int]:
    """Generate chains of fingerprints a few bits apart, with about a third clustered around one centre."""
    rng = random.Random(0)
    values = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(count):
        origin = rng.choice([values[0], rng.choice(values), rng.choice(values)])
        values.append(
            origin ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return sorted(set(map(signed, values)))


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_finds_all_neighbours_and_prunes_comparisons(
    radius, monkeypatch
):
    values = make_clustered_values(900)
    comparison_counts = []
    hamming = bk_trees.hamming
    indexed = np.array(values[::2])
    probes = np.array(values[::3])
    forest = Forest.build(indexed & 1, indexed)
    monkeypatch.setattr(
        bk_trees,
        "hamming",
        lambda a, b: comparison_counts.append(len(a)) or hamming(a, b),
    )
    actual = np.concatenate(list(forest.search(probes & 1, probes, radius)), axis=1)
    pairs = [(a, b) for a in values[::3] for b in values[::2] if a & 1 == b & 1]
    assert_same_rows(
        actual.T.tolist(),
        [pair for pair in pairs if is_within_hamming_radius(*pair, radius)],
    )
    assert sum(comparison_counts) < len(pairs) * 0.6


@pytest.mark.parametrize(
    ("radius", "tree_size", "broadcast"),
    [(2, 4_096, "10m"), (2, 40, "-1"), (3, 100, "10m")],
)
def test_edges_preserve_components_across_tree_sizes_and_join_strategies(
    spark, radius, tree_size, broadcast
):
    session = spark.newSession()
    values = make_clustered_values(600)
    session.conf.set(MAX_TREE_SIZE.key, tree_size)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    edges = find_near_duplicate_edges(
        create_df(session, zip(values), "fingerprint long"), radius
    )
    assert ("BroadcastHashJoin" in get_query_plan(edges)) == (broadcast != "-1")
    expected = (
        pair
        for pair in combinations(values, 2)
        if is_within_hamming_radius(*pair, radius)
    )
    assert find_connected_components(
        values, edges.collect()
    ) == find_connected_components(values, expected)


def test_groups_near_duplicate_documents(any_session):
    rng = random.Random(1)
    texts = [generate_text(rng, 600) for _ in range(8)] + [
        "one",
        "One\ttwo",
        "one two three",
        "tie " * 3 + "break",
    ]
    texts += [
        f"{rng.choice(texts)} {generate_text(rng, rng.randrange(4))}" for _ in range(80)
    ] + texts[:1] * 40
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    fingerprints = [(doc_id, simhash(text)) for doc_id, text in set(rows)]
    values = {value for _, value in fingerprints}
    groups = find_connected_components(
        values,
        (
            pair
            for pair in combinations(values, 2)
            if is_within_hamming_radius(*pair, 2)
        ),
    )
    assert max(map(len, groups.values())) > 2
    expected = [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other in fingerprints
                    if other in groups[value]
                ),
                key=seniority,
            ),
        )
        for doc_id, value in fingerprints
    ]
    actual = find_near_duplicates(documents(any_session, rows))
    assert_same_rows(actual.select("doc_id", "fingerprint", "component_id"), expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs = documents(
        spark,
        [
            (3, "A b"),
            (3, "A b"),
            (4, "a  B"),
            (None, "a b"),
            (None, "c"),
            (6, None),
            (7, " "),
        ],
    )
    assert_same_rows(
        drop_near_duplicates(docs),
        documents(spark, [(3, "A b"), (None, "c"), (6, None)]),
    )
