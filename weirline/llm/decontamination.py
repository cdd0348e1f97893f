"""Detect benchmark text in a corpus using a persisted positional inverted index.

The index is partitioned by document: each row is a segment with the postings of about a million words.
Building it requires no shuffle, and even the most frequent word is spread across segments. It is built once and can
then be searched with any benchmark, window length and slop.

A word is a run of digits, ASCII letters and non-ASCII characters. Only A-Z are lowercased.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from weirline.llm.arrays import (
    ALPHANUMERIC,
    expand_counts,
    batch_by_size,
    hash_lowercase_words,
    counts_to_offsets,
    text_chunks,
)
from weirline.llm.corpus import column_type, document_key, merge_spans, stored, without
from weirline.llm.postings import Postings, build_inverted_index
from weirline.plans.shapes import cut_lineage
from weirline.sources.folders import Folder, scratch_folder

WINDOW_WORDS = 10
SEGMENT_WORDS = 1_000_000
# Approximate amount of benchmark text searched in each scan of the index.
BLOCK_BYTES = 2 * 2**20
# Segments are megabytes each, so the Parquet writer must check its buffered size after every row.
WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(8 * 2**20),
}


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_words: int
) -> Iterator[pa.RecordBatch]:
    tokenized = (
        (chunk["doc"], *hash_lowercase_words(chunk["text"], ALPHANUMERIC))
        for chunk in text_chunks(batches)
    )
    for segment in batch_by_size(
        tokenized, lambda chunk: len(chunk[0]) + len(chunk[1]), segment_words
    ):
        keys, words, counts = zip(*segment)
        docs = pa.StructArray.from_arrays(
            [pa.concat_arrays(keys), np.concatenate(counts)], ["doc", "n_words"]
        )
        postings = {
            name: [value]
            for name, value in build_inverted_index(np.concatenate(words)).items()
        }
        yield pa.record_batch(
            {"docs": pa.ListArray.from_arrays([0, len(docs)], docs), **postings}
        )


def build_index(
    docs: DataFrame, folder: Folder, segment_words: int = SEGMENT_WORDS
) -> DataFrame:
    """Index all words in ``docs``, write the index to a new folder as Parquet, and read it back."""
    keyed = docs.select(document_key(), "text")
    schema = (
        f"docs array<struct<doc: {column_type(keyed, 'doc')}, n_words: bigint>>, "
        "terms binary, frequencies binary, gaps binary"
    )
    return stored(
        keyed.mapInArrow(partial(_build_segments, segment_words=segment_words), schema),
        folder,
        **WIDE_ROW_PARQUET_OPTIONS,
    )


def _search_index_segments(
    batches: Iterator[pa.RecordBatch], items: pa.Table, window: int, slop: int
) -> Iterator[pa.RecordBatch]:
    item_ids, texts = (items[name].combine_chunks() for name in ("item_id", "text"))
    words, counts = hash_lowercase_words(texts, ALPHANUMERIC)
    widths = np.minimum(counts, window)
    item_indices, item_starts = expand_counts(
        np.where(widths > 0, counts - widths + 1, 0)
    )
    window_starts = counts_to_offsets(counts)[item_indices] + item_starts
    windows_by_width = {
        width: np.flatnonzero(widths[item_indices] == width)
        for width in np.unique(widths[item_indices])
    }

    for segment in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        postings = Postings(
            *(segment[name][0].as_py() for name in ("terms", "frequencies", "gaps"))
        )
        keys, lengths = segment["docs"].flatten().flatten()
        doc_offsets = counts_to_offsets(lengths.to_numpy())
        term_ids = postings.terms.get_indexer(words)
        for width, windows in windows_by_width.items():
            for matched, starts, ends in postings.find(
                term_ids[window_starts[windows, None] + np.arange(width)], slop
            ):
                doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
                matches = {
                    "doc": keys.take(doc_indices),
                    "item_id": item_ids.take(item_indices[windows[matched]]),
                    "item_start": item_starts[windows[matched]],
                    "start": starts - doc_offsets[doc_indices],
                    "end": ends - doc_offsets[doc_indices],
                }
                yield pa.record_batch(matches).filter(
                    ends <= doc_offsets[doc_indices + 1]
                )


def search(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words from a ``benchmark`` item (``item_id``, ``text``).

    Shorter items form a single window, and items with no words are skipped. Items are deduplicated. A match may
    contain up to ``slop`` extra words. The benchmark is searched in blocks, so it can be any size.

    Returns ``doc``, ``item_id``, the window's ``item_start``, and the half-open ``start`` and ``end`` in the
    document. All offsets are in words. Duplicate documents produce their matches once per row.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive, and slop must not be negative")
    items = cut_lineage(
        benchmark.select("item_id", "text").filter(col("text") != "").distinct()
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    schema = (
        f"doc {column_type(index.select(inline('docs')), 'doc')}, item_id {column_type(items, 'item_id')}, "
        "item_start bigint, start bigint, end bigint"
    )

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        return cut_lineage(
            index.mapInArrow(
                partial(
                    _search_index_segments, items=block_items, window=window, slop=slop
                ),
                schema,
            )
        )

    return reduce(DataFrame.unionByName, map(search_block, range(num_blocks)))


def summarize_contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate the results of ``search`` for every indexed document row.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), and the sorted ``item_ids`` that matched.
    Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``.
    """
    matched_items = matches.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    hits = merge_spans(matches).join(matched_items, "doc")
    return (
        index.select(inline("docs"))
        .join(hits, "doc", "left")
        .select(
            "doc.doc_id",
            "n_words",
            coalesce("covered", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents in which ``search`` finds a benchmark match, leaving the rest unchanged."""
    with scratch_folder(docs.sparkSession, "postings") as scratch:
        return without(
            docs, search(build_index(docs, scratch / "index"), benchmark, window, slop)
        )
