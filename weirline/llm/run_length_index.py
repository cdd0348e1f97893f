"""A run-length compressed Burrows-Wheeler transform (BWT) index over one shard of short texts.

Stores the BWT runs and samples the suffix array only at run boundaries (Gagie, Navarro and Prezza, 2020).
Duplicate texts extend existing runs without adding new ones, so index size is independent of the number of copies.
"""

import numpy as np

from weirline.llm.arrays import TextBuffer, counts_to_offsets, run_starts


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by ranking increasingly long prefixes. Symbols must be non-negative, and the last one unique."""
    rank = symbols.astype(np.int64)
    suffix_array = np.arange(len(symbols))
    prefix_length = 1
    tied = suffix_array.copy()
    while len(tied):
        rank_bits = max(1, int(rank.max()).bit_length())
        ranks_per_key = 63 // rank_bits
        suffixes = suffix_array[tied]
        keys = rank[suffixes]
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= rank.take(suffixes + i * prefix_length, mode="clip")
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = suffixes[key_order]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        suffix_array[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))]
        prefix_length *= ranks_per_key
    return suffix_array


class RunLengthIndex:
    """An index over ``copies[i]`` copies of each text ``i``. Each row is a suffix of one copy, in sorted order."""

    def __init__(self, texts: TextBuffer, copies: np.ndarray):
        self.texts = texts
        self.ends = texts.bounds[1:] - 1
        sizes = np.diff(texts.bounds)
        self.end_rows = counts_to_offsets(copies)[:-1]

        # Terminate each text with a unique sentinel that sorts before all bytes, so matches cannot span texts.
        symbols = texts.data.astype(np.int64) + len(texts)
        symbols[self.ends] = np.arange(len(texts))
        suffix_array = build_suffix_array(symbols)
        bwt = np.maximum(symbols - len(texts) + 1, 0).astype(np.uint16)[
            suffix_array - 1
        ]

        run_offsets = np.append(run_starts(bwt), len(bwt))
        self.run_symbols = bwt[run_offsets[:-1]]
        self.run_bounds = counts_to_offsets(np.repeat(copies, sizes)[suffix_array])[
            run_offsets
        ]
        self.first_samples = suffix_array[run_offsets[:-1]]
        self.last_samples = suffix_array[run_offsets[1:] - 1]

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length in bytes for each pair of positions, within their texts."""
        remaining = np.repeat(self.ends, np.diff(self.texts.bounds)) - np.arange(
            len(self.texts.data)
        )
        max_lengths = np.minimum(remaining[left], remaining[right])
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(max_lengths)
        offset = 0
        while len(active):
            diff_bits = (
                self.texts.octets[left[active] + offset]
                ^ self.texts.octets[right[active] + offset]
            )
            lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            offset += 8
            active = active[
                np.flatnonzero((diff_bits == 0) & (max_lengths[active] > offset))
            ]
        return np.minimum(lengths, max_lengths)

    def _moves(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's LF-mapping shift and the LCP lengths at its boundaries after mapping.

        Prepending a run's symbol shifts all its rows equally. Its first row gets a new predecessor and its last
        a new successor. Both are boundaries of other runs, so the LCPs can be computed from the suffix array samples.
        """
        lf_order = np.argsort(self.run_symbols, kind="stable")
        shift, prev_lcp, next_lcp = np.zeros((3, len(lf_order)), np.int64)
        shift[lf_order] = (
            counts_to_offsets(np.diff(self.run_bounds)[lf_order])[:-1]
            - self.run_bounds[lf_order]
        )
        lcp = self._common_lengths(
            self.last_samples[lf_order[:-1]] - 1, self.first_samples[lf_order[1:]] - 1
        )
        next_lcp[lf_order[:-1]] = prev_lcp[lf_order[1:]] = lcp
        return shift, prev_lcp, next_lcp

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest substring starting at each text position that also occurs elsewhere.

        This is the larger of a row's LCPs with its two neighbours. All texts are traversed backwards through
        the index in lockstep: both LCPs grow by one inside a run and reset to precomputed values at its boundaries.
        """
        shift, run_prev_lcp, run_next_lcp = self._moves()
        first_rows = self.run_bounds[:-1]
        last_rows = self.run_bounds[1:] - 1
        lengths = self.ends - self.texts.bounds[:-1]
        longest_first = np.argsort(-lengths)
        ends = self.ends[longest_first]
        rows = self.end_rows[longest_first]
        prev_lcp = next_lcp = np.zeros(len(rows), np.int64)
        statistics = np.zeros(len(self.texts.data), np.int64)
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        for step, n_active in enumerate(active_counts.tolist(), 1):
            rows = rows[:n_active]
            run_ids = last_rows.searchsorted(rows)
            prev_lcp = np.where(
                rows == first_rows[run_ids],
                run_prev_lcp[run_ids],
                prev_lcp[:n_active] + 1,
            )
            next_lcp = np.where(
                rows == last_rows[run_ids],
                run_next_lcp[run_ids],
                next_lcp[:n_active] + 1,
            )
            rows = rows + shift[run_ids]
            statistics[ends[:n_active] - step] = np.maximum(prev_lcp, next_lcp)
        return statistics
