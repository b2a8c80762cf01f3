"""BK-trees over 64-bit fingerprints, built and searched level by level with vectorized operations.

Children are keyed by Hamming distance to their parent. By the triangle inequality, a probe at
distance d from a node only needs to follow edges d - r to d + r to find all matches within radius r.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from firmlink.llm.blocks import ranges, find_run_starts

# An edge is encoded as parent * _NUM_DISTANCES + distance.
_NUM_DISTANCES = 65

# Maximum number of (probe, node) pairs per batch when the search descends a level.
_MAX_FRONTIER_SIZE = 2**16


class Forest(NamedTuple):
    """One BK-tree per bucket. Nodes are sorted by bucket, and a bucket's first node is its root."""

    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        """Build a tree for each bucket. ``fingerprints`` must be distinct within each bucket."""
        order = np.lexsort((fingerprints, buckets))
        buckets = buckets[order]
        fingerprints = fingerprints[order]
        parents = np.searchsorted(buckets, buckets)
        pending = np.delete(np.arange(len(buckets)), find_run_starts(buckets))
        edges, children = [pending[:0]], [pending[:0]]
        while len(pending):
            parent_nodes = parents[pending]
            candidate_edges = parent_nodes * _NUM_DISTANCES + hamming(
                fingerprints[pending], fingerprints[parent_nodes]
            )
            new_edges, first_indices, edge_indices = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_indices])
            parents[pending] = pending[first_indices][edge_indices]
            pending = np.delete(pending, first_indices)
        edges = np.concatenate(edges)
        children = np.concatenate(children)
        order = np.argsort(edges)
        return cls(buckets, fingerprints, edges[order], children[order])

    def search(
        self, buckets: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[np.ndarray]:
        """Yield all same-bucket (probe, fingerprint) pairs within ``radius``, as 2 x n arrays."""
        nodes = np.searchsorted(self.buckets, buckets)
        has_tree = self.buckets.take(nodes, mode="clip") == buckets
        stack = [(probes[has_tree], nodes[has_tree])]
        while stack:
            probes, nodes = stack.pop()
            distances = hamming(probes, self.fingerprints[nodes])
            is_within_radius = distances <= radius
            yield np.stack(
                [probes[is_within_radius], self.fingerprints[nodes[is_within_radius]]]
            )

            starts, stops = (
                np.searchsorted(
                    self.edges,
                    nodes * _NUM_DISTANCES
                    + np.clip(distances + delta, 0, _NUM_DISTANCES),
                )
                for delta in (-radius, radius + 1)
            )
            probes, nodes = (
                np.repeat(probes, stops - starts),
                self.children[ranges(starts, stops - starts)],
            )
            for start in range(0, len(nodes), _MAX_FRONTIER_SIZE):
                stack.append(
                    (
                        probes[start : start + _MAX_FRONTIER_SIZE],
                        nodes[start : start + _MAX_FRONTIER_SIZE],
                    )
                )


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce each connected component to a star, linking every other vertex to its minimum vertex."""
    vertices, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(vertices))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([vertices, vertices[parents]])[:, vertices != vertices[parents]]
