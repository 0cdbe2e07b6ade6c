"""An array-backed BK-tree (Burkhard and Keller, 1973) for Hamming distance search over 64-bit fingerprints."""

from typing import NamedTuple

import numpy as np

from riskloom.llm.batches import concat_ranges

BITS = 64
EDGES_PER_NODE = BITS + 1


def distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BkTree(NamedTuple):
    """A BK-tree stored as ``nodes`` in breadth-first order, with one entry in ``edges`` per non-root node.

    Edges are encoded as ``parent * EDGES_PER_NODE + distance`` and sorted in ascending order, so a node's
    children within a distance range are contiguous.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "BkTree":
        """Build a tree from one or more distinct fingerprints. Insertion is vectorized, one level at a time."""
        nodes = fingerprints[:1]
        pending = fingerprints[1:]
        edges = np.zeros(0, np.int64)
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            candidate_edges = parents * EDGES_PER_NODE + distance(
                pending, nodes[parents]
            )
            new_edges, inserted_idx, edge_idx = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + edge_idx, inserted_idx)
            nodes = np.r_[nodes, pending[inserted_idx]]
            edges = np.r_[edges, new_edges]
            pending = np.delete(pending, inserted_idx)
        return cls(nodes, edges)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, node) pairs within ``radius``, as two parallel arrays of fingerprints.

        By the triangle inequality, a query at distance d from a node only needs to follow edges in d ± ``radius``.
        """
        node_idx = np.zeros(len(queries), np.int64)
        matches = [np.zeros((2, 0), np.int64)]
        while len(queries):
            distances = distance(queries, self.nodes[node_idx])
            is_match = distances <= radius
            matches.append(
                np.stack([queries[is_match], self.nodes[node_idx[is_match]]])
            )
            start = np.searchsorted(
                self.edges,
                node_idx * EDGES_PER_NODE + np.maximum(distances - radius, 0),
            )
            end = np.searchsorted(
                self.edges,
                node_idx * EDGES_PER_NODE + np.minimum(distances + radius, BITS),
                "right",
            )
            queries = np.repeat(queries, end - start)
            node_idx = concat_ranges(start, end - start) + 1
        return tuple(np.concatenate(matches, axis=1))
