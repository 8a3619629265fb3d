"""A byte trie with vectorised child lookups."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

ROOT = 0
NO_NODE = -1


class ByteTrie:
    """A bitmap trie with nodes numbered in breadth-first order, so siblings have consecutive ids.

    Each node stores its edges in four 64-bit bitmaps. A child is located by a popcount of the bits
    below its label's bit. `values` holds the value of the key that ends at each node, or -1.
    """

    def __init__(self, keys: Mapping[bytes, int]):
        prefixes = {key[:end] for key in keys for end in range(1, len(key) + 1)}
        sorted_prefixes = [
            b"",
            *sorted(prefixes, key=lambda prefix: (len(prefix), prefix)),
        ]
        node_ids = {prefix: node_id for node_id, prefix in enumerate(sorted_prefixes)}
        self.values = np.array(
            [keys.get(prefix, -1) for prefix in sorted_prefixes], np.int32
        )
        self.parents = np.array(
            [node_ids[prefix[:-1]] for prefix in sorted_prefixes], np.int32
        )
        self.labels = np.array(
            [0, *(prefix[-1] for prefix in sorted_prefixes[1:])], np.uint8
        )

        slots, masks = self._place(self.parents[1:], self.labels[1:])
        self._edges = np.zeros(4 * len(sorted_prefixes), np.uint64)
        np.bitwise_or.at(self._edges, slots, masks)
        child_counts = np.bitwise_count(self._edges).astype(np.int32)
        self._first_child = 1 + np.cumsum(child_counts, dtype=np.int32) - child_counts

    def __len__(self) -> int:
        return len(self.values)

    @staticmethod
    def _place(nodes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return 4 * nodes.astype(np.int64, copy=False) + (labels >> 6), np.uint64(1) << (
            labels & 63
        )

    def step(self, nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each node's child for the given label, or `NO_NODE` if there is no such edge."""
        slots, masks = self._place(nodes, labels)
        bitmaps = self._edges[slots]
        children = self._first_child[slots] + np.bitwise_count(
            bitmaps & (masks - np.uint64(1))
        )
        return np.where(bitmaps & masks, children, np.int64(NO_NODE))
