"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from firmlink.operators.skew import skew_join
from firmlink.session import TASK_EDGES
from firmlink.sinks.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and ``component_size`` of each ``node`` in a two-column edge list.

    The component ID is the smallest node in the component.

    Each round merges every node into the node with the smallest hash among itself and its neighbours.
    This shrinks both stars and long chains by a constant factor, so the number of rounds is
    logarithmic. Once the contracted graph fits in a single task, union-find resolves the rest.
    """
    edges_per_task = TASK_EDGES.of(edges.sparkSession)
    edges = materialize(edges.toDF("a", "b").dropna())
    merge_mappings = []
    while not merge_mappings or edges.count() > edges_per_task:
        merge_mappings.append(
            materialize(_find_merge_targets(edges, seed=len(merge_mappings)))
        )
        edges = materialize(_contract_edges(edges, merge_mappings[-1]))

    roots = _find_roots_in_single_partition(edges)
    for merge_mapping in reversed(merge_mappings):
        merged = skew_join(
            merge_mapping, roots.toDF("target", "root"), "target", "left"
        )
        roots = materialize(
            merged.select("node", coalesce("root", "target").alias("root"))
        )
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return skew_join(roots, components, "root").drop("root")


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label all ``nodes`` using :func:`connected_components`. Isolated nodes become singleton components."""
    labelled = skew_join(
        nodes.toDF("node"), connected_components(edges), "node", "left"
    )
    return labelled.select(
        "node",
        coalesce("component", "node").alias("component"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str):
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("target")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(build_sort_key("a"), build_sort_key("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["target"].alias("target"))


def _contract_edges(edges: DataFrame, merge_mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = skew_join(
            edges, merge_mapping.toDF(endpoint, f"new_{endpoint}"), endpoint
        )
    return (
        edges.filter("new_a <> new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _find_roots_in_single_partition(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[Hashable, Hashable] = {}

        def find_root(node: Hashable) -> Hashable:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            ):
                parent[find_root(a)] = find_root(b)
        if parent:
            yield pa.record_batch(
                {"node": list(parent), "root": [find_root(node) for node in parent]}
            )

    return edges.coalesce(1).mapInArrow(union_find, edges.toDF("node", "root").schema)
