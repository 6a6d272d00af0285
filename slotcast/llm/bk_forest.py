"""Array-backed BK-trees over 64-bit fingerprints, with vectorised batch search."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from slotcast.llm.batches import concat_ranges

# Exceeds any distance plus any radius, so the edge key ranges of two parents never overlap.
_EDGES_PER_NODE = 256
_MAX_VISITS_PER_BATCH = 1 << 17


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between arrays of signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class BKForest:
    """A forest with one BK-tree per bucket. A node has at most one child per Hamming distance.

    Nodes are indexed breadth-first, starting with the roots in bucket order. A node's key in
    ``edges`` encodes its parent's index and its distance to that parent, and is negative for a
    root. The keys are sorted, so the children within a distance range are contiguous.
    """

    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> Self:
        """Build the forest level by level. The first fingerprint to reach a free edge takes it."""
        _, nodes, parents = np.unique(buckets, return_index=True, return_inverse=True)
        edges = np.full(len(nodes), -_EDGES_PER_NODE)
        pending = np.delete(np.arange(len(buckets)), nodes)
        parents = np.delete(parents, nodes)
        while len(pending):
            distances = hamming(fingerprints[pending], fingerprints[nodes[parents]])
            new_edges, first_idx, inverse = np.unique(
                parents * _EDGES_PER_NODE + distances,
                return_index=True,
                return_inverse=True,
            )
            parents = np.delete(len(nodes) + inverse, first_idx)
            nodes = np.concatenate([nodes, pending[first_idx]])
            edges = np.concatenate([edges, new_edges])
            pending = np.delete(pending, first_idx)
        return cls(buckets[nodes], fingerprints[nodes], edges)

    def search(
        self, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all same-bucket (probe, node) pairs within ``radius``, in bounded batches.

        By the triangle inequality, a probe at distance d from a node can only have matches in
        subtrees whose edge distance is between d - radius and d + radius.
        """
        root_buckets = self.buckets[self.edges < 0]
        probes = np.flatnonzero(np.isin(buckets, root_buckets))
        stack = [(probes, np.searchsorted(root_buckets, buckets[probes]))]
        while stack:
            probes, nodes = stack.pop()
            distances = hamming(fingerprints[probes], self.fingerprints[nodes])
            yield probes[distances <= radius], nodes[distances <= radius]

            edge_keys = nodes * _EDGES_PER_NODE + distances
            starts = np.searchsorted(self.edges, edge_keys - radius)
            counts = np.searchsorted(self.edges, edge_keys + radius, "right") - starts
            probes = np.repeat(probes, counts)
            nodes = concat_ranges(starts, counts)
            for offset in range(0, len(probes), _MAX_VISITS_PER_BATCH):
                batch = slice(offset, offset + _MAX_VISITS_PER_BATCH)
                stack.append((probes[batch], nodes[batch]))
