"""Exact substring deduplication: remove long repeated byte strings using run-length Burrows-Wheeler indexes.

The corpus is too large to index in one task, so identical substrings are first shuffled to the same shard:

1. A *window* is a substring of ``min_length`` bytes. Its *anchor* (minimizer) is the minimum hash of its shorter
   substrings, so identical windows have the same anchor. Consecutive windows that share an anchor form a *phrase*.
2. A phrase whose anchor occurs only once cannot contain a repeat. The rest are deduplicated by 64-bit digest,
   and each distinct phrase is sent to its anchor's shard with its occurrence count.
3. Each shard is indexed, and its matching statistics identify the windows that occur more than once.

An anchor is skewed if it has too many distinct phrases for one shard, e.g. boilerplate in many different contexts.
Its phrases are split again with longer anchors. This terminates because a full-window anchor has only one phrase.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    substring,
    zip_with,
)

from weirline.llm.arrays import (
    LOW_BYTE_MASKS,
    TextBuffer,
    expand_counts,
    mix64,
    run_starts,
    text_chunks,
    rebatch_by_group,
)
from weirline.llm.corpus import (
    column_type,
    document_key,
    merge_spans,
    pack_row,
    stored,
    unpack_row,
    text_or_empty,
)
from weirline.llm.run_length_index import RunLengthIndex
from weirline.plans.joins import broadcast_if_small, join_summaries
from weirline.plans.shapes import cut_lineage, with_column_computed_once
from weirline.sources.folders import Folder, scratch_folder

MIN_LENGTH = 200
# Maximum number of distinct phrases per anchor, and target number of phrases per index shard.
ANCHOR_PHRASES = 2048
SHARD_PHRASES = 768
# Phrase splitting holds several 64-bit values per input byte, so it uses smaller chunks than other steps.
PHRASE_CHUNK_BYTES = 64 * 1024
WINDOWS_PER_SEGMENT = 256 * 1024


def _substring_hashes(texts: TextBuffer, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each position by repeatedly combining hashes of shorter substrings."""
    hashed_length = min(length, 8)
    hashes = texts.octets & LOW_BYTE_MASKS[hashed_length]
    while True:
        mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> 32
        mixed *= np.uint64(0xD6E8FEB86659FD93 + 2 * hashed_length)
        if hashed_length == length:
            return mixed
        step = min(hashed_length, length - hashed_length)
        hashes = mixed[:-step] + hashes[step:]
        hashed_length = hashed_length + step


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_into_phrases(
    batches: Iterator[pa.RecordBatch], window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    hashes_per_window = window - anchor_length + 1
    for chunk in text_chunks(batches, PHRASE_CHUNK_BYTES):
        texts = TextBuffer(chunk["text"])
        hashes = _substring_hashes(texts, anchor_length)
        anchors = _sliding_minimum(hashes, hashes_per_window)
        text_starts = texts.bounds[:-1]
        window_start_limits = np.maximum(texts.bounds[1:] - window, text_starts)
        boundaries = np.sort(
            np.concatenate((run_starts(anchors), text_starts, window_start_limits))
        )
        row_indices = np.searchsorted(text_starts, boundaries[:-1], "right") - 1
        window_counts = np.where(
            boundaries[:-1] < window_start_limits[row_indices], np.diff(boundaries), 0
        )

        # Periodic text can keep the same anchor indefinitely, so split long runs at the maximum phrase length.
        run_indices, split_indices = expand_counts(
            -(-window_counts // hashes_per_window)
        )
        starts = boundaries[run_indices] + split_indices * hashes_per_window
        row_indices = row_indices[run_indices]
        ends = (
            np.minimum(starts + hashes_per_window, boundaries[run_indices + 1])
            + window
            - 1
        )
        # A phrase can contain an internal repeat only if its anchor slides out of one window and recurs in the next.
        recurrences = np.flatnonzero(hashes[: len(anchors[1:])] == anchors[1:])
        offsets = np.arange(0, window + hashes_per_window, anchor_length)[:, None]
        digest_parts = hashes[np.minimum(starts + offsets, ends - anchor_length)] + (
            offsets + ends - starts
        ).view(np.uint64)
        yield pa.record_batch(
            {
                "doc": chunk["doc"].take(row_indices),
                "copies": chunk["copies"].take(row_indices),
                "anchor": anchors[starts].view(np.int64),
                "digest": mix64(digest_parts).sum(axis=0).view(np.int64),
                "start": (
                    starts
                    - text_starts[row_indices]
                    + chunk["offset"].to_numpy()[row_indices]
                ).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "periodic": recurrences.searchsorted(starts)
                < recurrences.searchsorted(ends - window),
            }
        )


def _match_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_group(batches, "anchor", SHARD_PHRASES):
        texts = TextBuffer(shard["text"])
        is_repeated = (
            RunLengthIndex(texts, shard["copies"].to_numpy()).matching_statistics()
            >= window
        )
        starts, stops = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        row_indices = np.searchsorted(texts.bounds, starts, "right") - 1
        yield pa.record_batch(
            {
                "anchor": shard["anchor"].take(row_indices),
                "digest": shard["digest"].take(row_indices),
                "copies": shard["copies"].take(row_indices),
                "start": (starts - texts.bounds[row_indices]).astype(np.int32),
                "end": (stops + window - 1 - texts.bounds[row_indices]).astype(
                    np.int32
                ),
            }
        )


def _split_into_segments(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into bounded, overlapping segments with an ``offset``. Each window is in exactly one segment."""
    last_window_start = greatest(F.length("text") - window, lit(0))
    with_offsets = texts.withColumn(
        "offset", explode(sequence(lit(0), last_window_start, lit(WINDOWS_PER_SEGMENT)))
    )
    return with_offsets.withColumn(
        "text", substring("text", col("offset") + 1, WINDOWS_PER_SEGMENT + window - 1)
    )


def _find_shared_anchor_positions(
    texts: DataFrame, window: int, anchor_length: int, folder: Folder
) -> DataFrame:
    """Return the positions of phrases whose anchor occurs more than once, materialized in ``folder``."""
    schema = (
        f"doc {column_type(texts, 'doc')}, copies bigint, anchor bigint, digest bigint, "
        "start int, length int, periodic boolean"
    )
    split_phrases = partial(
        _split_into_phrases, window=window, anchor_length=anchor_length
    )
    occurrence_count = F.sum(col("copies") + col("periodic").cast("int")).alias("uses")
    with scratch_folder(texts.sparkSession, "phrases") as scratch:
        positions = stored(
            _split_into_segments(texts, window).mapInArrow(split_phrases, schema),
            scratch / "places",
        )
        shared_anchors = stored(
            positions.groupBy("anchor").agg(occurrence_count).filter(col("uses") > 1),
            scratch / "anchors",
        )
        return stored(
            join_summaries(positions, shared_anchors, ["anchor"], "uses").drop(
                "uses", "periodic"
            ),
            folder,
        )


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    max_phrases: int,
    folder: Folder,
) -> DataFrame:
    """Return spans (``doc``, ``start``, ``end``) of repeated windows in ``texts`` (``doc``, ``text``, ``copies``)."""
    positions = _find_shared_anchor_positions(
        texts, window, anchor_lengths[0], folder / "places"
    )
    first_occurrence = F.min(struct("doc", "start", "length")).alias("example")
    distinct_phrases = positions.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), first_occurrence
    )
    with_text = distinct_phrases.select("*", "example.*").join(
        texts.select("doc", "text").dropDuplicates(["doc"]), "doc"
    )
    phrase_text = substring("text", col("start") + 1, col("length")).alias("text")
    phrases = stored(
        with_text.select("anchor", "digest", "copies", phrase_text), folder / "phrases"
    )

    skewed_anchors = broadcast_if_small(
        phrases.groupBy("anchor")
        .count()
        .filter(col("count") > max_phrases)
        .select("anchor")
    )
    shards = (
        phrases.join(skewed_anchors, "anchor", "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    schema = "anchor bigint, digest bigint, copies bigint, start int, end int"
    matches = shards.mapInArrow(partial(_match_shards, window=window), schema)
    if not skewed_anchors.isEmpty():
        doc_columns = [
            struct("anchor", "digest", "copies").alias("doc"),
            "text",
            "copies",
        ]
        skewed_phrases = (
            phrases.join(skewed_anchors, "anchor", "left_semi")
            .select(*doc_columns)
            .hint("rebalance", "doc")
        )
        skewed_matches = _find_repeated_spans(
            skewed_phrases, window, anchor_lengths[1:], max_phrases, folder / "crowded"
        )
        matches = matches.unionByName(skewed_matches.select("doc.*", "start", "end"))

    # A phrase is shorter than two windows, so all repeats in it overlap and form one span.
    span_bounds = F.min("start").alias("start"), F.max("end").alias("end")
    matches = stored(
        matches.groupBy("anchor", "digest", "copies").agg(*span_bounds),
        folder / "found",
    )
    offsets = positions.select("doc", "anchor", "digest", col("start").alias("offset"))
    doc_matches = join_summaries(offsets, matches, ["anchor", "digest"], "copies")
    return doc_matches.select(
        "doc", *((col("offset") + col(name)).alias(name) for name in ("start", "end"))
    )


def find_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, anchor_phrases: int = ANCHOR_PHRASES
) -> DataFrame:
    """Return the byte spans to remove, in ``merge_spans`` format, for each document that contains repeats.

    ``anchor_phrases`` limits memory use per task and does not affect the result.
    """
    if min_length < 3 or anchor_phrases < 1:
        raise ValueError("min_length must be 3 or more, and anchor_phrases positive")
    initial_copies = lit(1).cast("bigint").alias("copies")
    texts = docs.select(
        document_key(), text_or_empty().cast("binary").alias("text"), initial_copies
    )
    anchor_lengths = (min_length // 3, min_length * 7 // 8, min_length)
    with scratch_folder(docs.sparkSession, "repeats") as scratch:
        return cut_lineage(
            merge_spans(
                _find_repeated_spans(
                    texts, min_length, anchor_lengths, anchor_phrases, scratch
                )
            )
        )


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, anchor_phrases: int = ANCHOR_PHRASES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_length``-byte substring that occurs more than once.

    All occurrences are removed, including the first. They may overlap or share a document, but never span documents.
    Duplicate rows count as separate occurrences. Nothing is removed from null, empty or shorter texts.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal, half-open, sorted) and ``kept_bytes``.
    ``kept_bytes`` is binary because a repeat can end inside a multi-byte character.
    """
    joined = pack_row(docs, document_key()).join(
        find_repeats(docs, min_length, anchor_phrases), "doc", "left"
    )
    joined = with_column_computed_once(
        joined, "bytes", coalesce("row.text", lit("")).cast("binary")
    )
    spans = coalesce("spans", array())

    def slice_bytes(start: Column, end: Column) -> Column:
        return substring("bytes", start + 1, end - start).cast("string")

    retained_slices = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], F.length("bytes")),
        slice_bytes,
    )
    return unpack_row(
        joined,
        n_bytes=F.length("bytes").cast("bigint"),
        n_removed=coalesce("covered", lit(0)),
        removed_spans=spans,
        kept_bytes=concat_ws("", retained_slices).cast("binary"),
    )
