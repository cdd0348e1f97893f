"""Near-duplicate detection using SimHash (Charikar, 2002) and a self-join of binary tries.

Fingerprints are deduplicated first, then their trie is partitioned across tasks. With the bits split into
``max_distance + 1`` blocks, two fingerprints within ``max_distance`` must match on at least one block, so they
share a subtrie when that block is the prefix. A subtrie that is still too large, due to corpus size or a large
cluster of near-duplicates, is split recursively on its remaining bits. Connectivity is preserved, and a task
emits at most one edge per fingerprint rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from weirline.llm.arrays import (
    NON_SPACE,
    TextBuffer,
    expand_counts,
    counts_to_offsets,
    text_chunks,
    rebatch_by_group,
)
from weirline.llm.components import connected_components
from weirline.llm.corpus import (
    column_type,
    document_key,
    pack_row,
    unpack_row,
    with_summaries,
    without,
)
from weirline.llm.hamming_trie import Tries
from weirline.plans.joins import broadcast_if_small
from weirline.plans.shapes import cut_lineage, with_column_computed_once

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SUBTRIE_KEYS = 4096

# Row v holds the bits of byte v, least significant first.
BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _shingle_hashes(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle and the index of the text it belongs to."""
    texts = TextBuffer(pc.ascii_lower(column))
    words = texts.spans(NON_SPACE)
    normalized = b" ".join(texts.data.tobytes().split())
    word_starts = counts_to_offsets(words.ends - words.starts + 1)
    widths = np.minimum(words.counts, width)
    text_ids, offsets = expand_counts(
        np.where(widths > 0, words.counts - widths + 1, 0)
    )
    first_words = counts_to_offsets(words.counts)[text_ids] + offsets
    slices = map(
        slice,
        word_starts[first_words].tolist(),
        (word_starts[first_words + widths[text_ids]] - 1).tolist(),
    )
    hashes = map(
        xxh64_intdigest, map(normalized.__getitem__, slices), repeat(HASH_SEED)
    )
    return np.fromiter(hashes, "<u8", len(first_words)), text_ids


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        hashes, text_ids = _shingle_hashes(chunk["text"], width)
        bit_counts = [
            np.bincount(256 * text_ids + byte, minlength=256 * len(chunk)).reshape(
                -1, 256
            )
            @ BYTE_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        bits = (
            2 * np.hstack(bit_counts)
            > np.bincount(text_ids, minlength=len(chunk))[:, None]
        )
        fingerprints = np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
        yield pa.record_batch({"doc": chunk["doc"], "fingerprint": fingerprints})


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc`` key and its ``fingerprint`` as a signed 64-bit integer.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces; a shorter text is a
    single shingle. A bit is set if it is set in over half of the shingle hashes, so ties and wordless texts give 0.
    """
    keyed = docs.select(document_key(), "text")
    schema = f"doc {column_type(keyed, 'doc')}, fingerprint bigint"
    return keyed.mapInArrow(partial(_fingerprint_batches, width=shingle_words), schema)


def _with_child_masks(subtries: DataFrame, n_blocks: int) -> DataFrame:
    """Add ``masks``, each combining the subtrie's ``mask`` of fixed bits with one block of its free bits."""
    bits = transform(
        sequence(lit(0), lit(63)), lambda n: call_function("shiftleft", expr("1L"), n)
    )
    subtries = with_column_computed_once(
        subtries, "free", F.filter(bits, lambda bit: bit.bitwiseAND(col("mask")) == 0)
    )

    def build_child_mask(block: int) -> Column:
        block_bits = F.filter("free", lambda _, i: i % n_blocks == block)
        return aggregate(block_bits, col("mask"), lambda mask, bit: mask.bitwiseOR(bit))

    return subtries.withColumn("masks", array(*map(build_child_mask, range(n_blocks))))


def _partition_into_subtries(
    keys: DataFrame, max_distance: int, max_keys: int
) -> DataFrame:
    """Assign each ``fingerprint`` to size-bounded subtries so any two within ``max_distance`` share a ``subtrie``."""
    n_blocks, finalized = max_distance + 1, []
    root = keys.sparkSession.range(1).select(col("id").alias("mask"))
    initial_masks = _with_child_masks(root, n_blocks).first().masks
    df = keys.withColumn(
        "masks", array(*(lit(mask).cast("bigint") for mask in initial_masks))
    )
    while True:
        df = df.select("fingerprint", explode("masks").alias("mask"))
        df = df.withColumn(
            "subtrie", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
        # A subtrie with fewer free bits than blocks cannot be split, and has fewer than 2 ** n_blocks keys.
        should_split = (col("count") > max_keys) & (64 - bit_count("mask") >= n_blocks)
        oversized = df.groupBy("subtrie", "mask").count().filter(should_split)
        oversized = broadcast_if_small(
            _with_child_masks(oversized, n_blocks).select("subtrie", "masks")
        )
        finalized.append(
            df.join(oversized, "subtrie", "left_anti").select("subtrie", "fingerprint")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized)
        df = cut_lineage(df.join(oversized, "subtrie").select("fingerprint", "masks"))


def _link_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "subtrie", SUBTRIE_KEYS):
        subtries = batch["subtrie"].to_numpy()
        keys = batch["fingerprint"].to_numpy()
        keys = keys[np.lexsort((keys.view(np.uint64), subtries))]
        roots = keys[Tries(subtries, keys.view(np.uint64)).link(max_distance)]
        yield pa.record_batch(
            {"left": keys[keys != roots], "right": roots[keys != roots]}
        )


def link_fingerprints(
    keys: DataFrame, max_distance: int = MAX_DISTANCE, subtrie_keys: int = SUBTRIE_KEYS
) -> DataFrame:
    """Return edges (``left``, ``right``) between the distinct values of ``fingerprint``.

    The edges give the same connected components as all pairs within Hamming distance ``max_distance``.
    ``subtrie_keys`` bounds a task's work per subtrie and does not affect the components.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must lie between 0 and 15")
    partitioned = _partition_into_subtries(
        keys.select("fingerprint"), max_distance, subtrie_keys
    ).repartition("subtrie")
    link_partition = partial(_link_batches, max_distance=max_distance)
    return partitioned.sortWithinPartitions("subtrie").mapInArrow(
        link_partition, "left bigint, right bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc`` key, its ``fingerprint``, and the key of its group's canonical document, ``leader``.

    A group is a connected component with edges of Hamming distance up to ``max_distance``, so all texts without
    words share a group. The leader has the lowest ``doc_id`` (nulls last), with ties broken by text hash.
    """
    fingerprints = cut_lineage(compute_fingerprints(docs, shingle_words))
    sort_key = struct(col("doc.doc_id").isNull().alias("unnamed"), "doc")
    keys = cut_lineage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("rank"), count("*").alias("rows")
        )
    )
    roots = connected_components(
        link_fingerprints(keys, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = cut_lineage(
        keys.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    groups = cut_lineage(
        members.groupBy("root").agg(
            F.min("rank")["doc"].alias("leader"), count("*").alias("keys")
        )
    )
    leader_lookup = cut_lineage(
        with_summaries(members, groups, ["root"], "keys").select(
            "fingerprint", "rows", "leader"
        )
    )
    return with_summaries(fingerprints, leader_lookup, ["fingerprint"], "rows").select(
        "doc", "fingerprint", "leader"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only each group's leader row, unchanged. Among rows with the same ID and text, an arbitrary one is kept."""
    doc_counts = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("doc", "leader")
        .count()
    )
    is_leader = col("doc") == col("leader")
    duplicate_keys = cut_lineage(doc_counts.filter(~is_leader | (col("count") > 1)))
    duplicated_leaders = duplicate_keys.filter(is_leader).select("doc")
    if duplicated_leaders.isEmpty():
        return without(docs, duplicate_keys)
    leader_copies = pack_row(docs, document_key()).join(
        broadcast_if_small(duplicated_leaders), "doc", "left_semi"
    )
    return without(docs, duplicate_keys).union(
        unpack_row(leader_copies.dropDuplicates(["doc"]))
    )
