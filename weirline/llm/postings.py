"""Build and run phrase searches on one segment of a positional inverted index. A segment holds whole documents."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from weirline.llm.arrays import (
    expand_counts,
    counts_to_offsets,
    run_starts,
    slices_by_size,
)

POSITION_BITS = 32
POSITION_MASK = 2**POSITION_BITS - 1
# Number of candidate start positions intersected per batch. Bounds memory usage during a search.
START_BATCH_SIZE = 2**19


def build_inverted_index(word_hashes: np.ndarray) -> dict[str, bytes]:
    """Serialize a sequence of word hashes as ``terms``, their ``frequencies``, and position ``gaps``."""
    term_ids, terms = pd.factorize(word_hashes)
    positions = (
        np.sort(term_ids << POSITION_BITS | np.arange(len(word_hashes))) & POSITION_MASK
    )
    return {
        "terms": terms.astype("<i8").tobytes(),
        "frequencies": np.bincount(term_ids).astype("<i4").tobytes(),
        "gaps": np.diff(positions, prepend=0).astype("<i4").tobytes(),
    }


class Postings:
    """An index segment deserialized for search. Positions are numbered consecutively across its documents."""

    def __init__(self, terms: bytes, frequencies: bytes, gaps: bytes):
        self.terms = pd.Index(np.frombuffer(terms, "<i8"))
        self.frequencies = np.frombuffer(frequencies, "<i4").astype(np.int64)
        self.list_starts = counts_to_offsets(self.frequencies)
        term_ids = np.repeat(np.arange(len(self.terms)), self.frequencies)
        entries = term_ids << POSITION_BITS | np.cumsum(
            np.frombuffer(gaps, "<i4"), dtype=np.int64
        )
        self.entries = np.append(entries, np.iinfo(np.int64).max)

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position, or a value past all positions if none."""
        base_keys = terms << POSITION_BITS
        return (
            self.entries[self.entries.searchsorted(base_keys + positions)] - base_keys
        )

    def find(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the phrase index, start and end of all matches of ``phrases`` (rows of term IDs, -1 if unknown).

        A match is the shortest span from its start that contains the phrase's terms in order, with at most ``slop``
        other words in between. Candidates come from the rarest term and are filtered by increasingly frequent terms.
        """
        known_ids = np.flatnonzero((phrases >= 0).all(axis=1))
        phrases = phrases[known_ids]
        offsets = np.argsort(self.frequencies[phrases], axis=1)
        terms = np.take_along_axis(phrases, offsets, axis=1)
        min_frequencies = self.frequencies[terms[:, 0]]
        for batch in slices_by_size(min_frequencies * (slop + 1), START_BATCH_SIZE):
            phrase_ids, entry_idx = expand_counts(min_frequencies[batch])
            phrase_ids += batch.start
            max_starts = (
                self.entries[self.list_starts[terms[phrase_ids, 0]] + entry_idx]
                & POSITION_MASK
            ) - offsets[phrase_ids, 0]
            candidates = np.sort(
                phrase_ids << POSITION_BITS
                | np.maximum(max_starts - np.arange(slop + 1)[:, None], 0),
                None,
            )
            phrase_ids, starts = np.divmod(
                candidates[run_starts(candidates)], 2**POSITION_BITS
            )
            for rank in range(1, phrases.shape[1]):
                expected_positions = starts + offsets[phrase_ids, rank]
                within_slop = (
                    self._next(terms[phrase_ids, rank], expected_positions)
                    <= expected_positions + slop
                )
                phrase_ids = phrase_ids[within_slop]
                starts = starts[within_slop]
            ends = starts + phrases.shape[1]
            if slop:
                phrase_ids, starts, ends = self._in_order(
                    phrases, phrase_ids, starts, slop
                )
            yield known_ids[phrase_ids], starts, ends

    def _in_order(
        self, phrases: np.ndarray, phrase_ids: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple:
        """Filter proximity matches to those whose terms occur in order, and compute their end positions."""
        ends = starts
        for offset in range(phrases.shape[1]):
            next_positions = self._next(phrases[phrase_ids, offset], ends)
            within_slop = next_positions <= starts + (offset + slop if offset else 0)
            phrase_ids = phrase_ids[within_slop]
            starts = starts[within_slop]
            ends = next_positions[within_slop] + 1
        return phrase_ids, starts, ends
