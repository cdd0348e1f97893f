"""Executor-side helpers for splitting Arrow batches into bounded chunks and converting text to word hashes.

Words are identified by 64-bit hashes. The chance of any collision among a billion distinct words is about 3%.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Part = TypeVar("Part")

# Text is processed in chunks small enough for the working arrays to fit in the CPU cache.
CHUNK_BYTES = 256 * 1024

WHITE_SPACE = b" \t\n\v\f\r"
# Byte lookup tables for ``TextBuffer.spans``: 1 for the bytes that belong to a word.
NON_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
PUNCTUATION = bytes(
    is_non_space and not is_alnum
    for is_non_space, is_alnum in zip(NON_SPACE, ALPHANUMERIC)
)

# Entry n selects the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(([len(values) > 0], values[1:] != values[:-1]))
    )


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices, each smaller than ``target_size`` when its last item is excluded."""
    starts = run_starts(counts_to_offsets(sizes)[:-1] // target_size).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``target_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        yield from (
            batch[row_slice] for row_slice in slices_by_size(sizes, target_bytes)
        )


def batch_by_size(
    items: Iterable[Part], size_fn: Callable[[Part], int], target_size: int
) -> Iterator[list[Part]]:
    """Batch consecutive items, yielding each batch as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by ``key`` into batches of about ``target_rows``, without splitting a group."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = np.append(run_starts(batch[key].to_numpy()), len(batch))
        *complete, pending = (
            batch[offsets[part.start] : offsets[part.stop]]
            for part in slices_by_size(np.diff(offsets), target_rows)
        )
        yield from complete
    if pending is not None:
        yield pending


class Spans(NamedTuple):
    """Ordered byte ranges in a text buffer, with the number of ranges per text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class TextBuffer:
    """Texts concatenated into one byte array, each followed by a space. Text ``i`` starts at ``bounds[i]``."""

    def __init__(self, column: pa.Array):
        space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
        delimited = pc.binary_join_element_wise(
            column.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        self.bounds = np.frombuffer(
            delimited.buffers()[1], np.int64, len(delimited) + 1
        )
        size = int(self.bounds[-1])
        self._padded = delimited.buffers()[2][:size].to_pybytes() + b" " * 8
        self.data = np.frombuffer(self._padded, np.uint8, size)
        # Overlapping view that reads the eight bytes at each offset as a little-endian uint64.
        self.octets = np.ndarray(size, "<u8", self._padded, strides=1)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def spans(self, byte_table: bytes) -> Spans:
        """Return the maximal runs of bytes flagged in ``byte_table``."""
        mask = np.frombuffer(b"\0" + self._padded.translate(byte_table), np.bool_)
        starts, ends = np.flatnonzero(mask[1:] != mask[:-1]).reshape(-1, 2).T.copy()
        return Spans(starts, ends, np.diff(np.searchsorted(starts, self.bounds)))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return an unsigned 64-bit hash of the full contents of each byte range."""
        lengths = ends - starts
        sums = mix64(
            self.octets[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
        ) + lengths.view(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        long_indices, block_indices = expand_counts((lengths[long_spans] - 1) // 8)
        span_ids = long_spans[long_indices]
        offsets = 8 * (block_indices + 1)
        blocks = self.octets[starts[span_ids] + offsets] & LOW_BYTE_MASKS.take(
            lengths[span_ids] - offsets, mode="clip"
        )
        np.add.at(sums, span_ids, mix64(mix64(blocks) + offsets.view(np.uint64)))
        return sums


def hash_lowercase_words(
    column: pa.Array, byte_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return signed hashes of the ASCII-lowercased words, and the word count of each text."""
    texts = TextBuffer(pc.ascii_lower(column))
    word_spans = texts.spans(byte_table)
    return (
        texts.hashes(word_spans.starts, word_spans.ends).view(np.int64),
        word_spans.counts,
    )
