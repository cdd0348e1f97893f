"""Hamming-distance self-join of 64-bit keys using binary tries, run within a single task."""

import numpy as np

# Maximum node pairs compared at once. Combined with depth-first traversal, this bounds the join's memory use.
PAIR_BATCH_SIZE = 32_768


class Tries:
    """Path-compressed tries, one per group, over distinct unsigned keys sorted by group and key.

    Node ``i`` is the leaf for key ``i``, and node ``n + i`` is the branch node between keys ``i`` and ``i + 1``.
    A node covers the keys from ``first`` to ``last``, which share the bits selected by its ``prefix_mask``.
    """

    def __init__(self, groups: np.ndarray, keys: np.ndarray):
        n_keys = len(keys)
        self.keys = keys
        self.first, self.last = np.tile(np.arange(n_keys), (2, 2))
        self.children = np.zeros((2, 2 * n_keys), np.int64)
        self.prefix_mask = np.full(2 * n_keys, 2**64 - 1, np.uint64)

        splits = np.flatnonzero(groups[1:] == groups[:-1])
        suffix_masks = keys[splits] ^ keys[splits + 1]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> shift
        self.forks = n_keys + splits
        self.prefix_mask[self.forks] = ~suffix_masks

        # Build bottom-up: a branch node's children are the largest subtrees built so far on either side of it.
        starting_at, ending_at = np.tile(np.arange(n_keys), (2, 1))
        for level in np.unique(suffix_masks):
            level_splits = splits[suffix_masks == level]
            parents = n_keys + level_splits
            left = ending_at[level_splits]
            right = starting_at[level_splits + 1]
            self.children[:, parents] = left, right
            self.first[parents], self.last[parents] = self.first[left], self.last[right]
            starting_at[self.first[parents]] = ending_at[self.last[parents]] = parents

    def link(self, max_distance: int) -> np.ndarray:
        """Return, for each key, the lowest key index in its connected component.

        Keys of the same group are linked when their Hamming distance is at most ``max_distance``. The two subtrees
        of every branch node are traversed together. A node pair is pruned when its prefixes already differ in too
        many bits, or when all keys under both nodes are known to be connected.
        """
        roots = np.arange(len(self.keys))
        prefixes = self.keys[self.first]
        shared_root = self._shared_roots(roots)
        pending = [self.children[:, self.forks]]
        while pending:
            pairs = pending.pop()
            if pairs.shape[1] > PAIR_BATCH_SIZE:
                pending += np.array_split(pairs, 2, axis=1)
                continue
            a, b = pairs
            distances = np.bitwise_count(
                (prefixes[a] ^ prefixes[b]) & self.prefix_mask[a] & self.prefix_mask[b]
            )
            candidates = np.flatnonzero(
                (distances <= max_distance) & (shared_root[a] != shared_root[b])
            )
            a, b = a[candidates], b[candidates]
            shallower = np.where(self.prefix_mask[a] <= self.prefix_mask[b], a, b)
            deeper = a + b - shallower
            is_leaf_pair = shallower < len(roots)
            if is_leaf_pair.any():
                roots = _union_sets(roots, a[is_leaf_pair], b[is_leaf_pair])
                shared_root = self._shared_roots(roots)
                shallower = shallower[~is_leaf_pair]
                deeper = deeper[~is_leaf_pair]
            if len(deeper):
                pending.append(
                    np.stack(
                        (
                            self.children.take(shallower, axis=1).ravel(),
                            np.tile(deeper, 2),
                        )
                    )
                )
        return roots

    def _shared_roots(self, roots: np.ndarray) -> np.ndarray:
        """Return the component root shared by each node's keys, or a unique negative sentinel if their roots differ."""
        run_ids = np.cumsum(np.diff(roots, prepend=0) != 0)
        return np.where(
            run_ids[self.first] == run_ids[self.last],
            roots[self.first],
            ~np.arange(len(self.first)),
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each ``left``/``right`` pair. A set's root is its lowest member."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
