"""Partition documents into size-bounded shards using extendible hashing (Fagin et al., 1979).

A shard holds the documents that share a hash prefix, and is named ``b`` followed by the prefix bits. A bucket
is split on the next bit only while it exceeds the size limit. As the corpus grows, shards that still fit
are preserved, and a document can only move into a child of its previous shard.

Duplicate rows share a hash, so splitting cannot separate them. If they alone exceed the limit, their hashes
are salted with a row number to distribute them across all shards.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    left,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
)

from weirline.llm.corpus import pack_row, unpack_row, text_or_empty
from weirline.plans.joins import broadcast_if_small
from weirline.plans.ordering import number_order
from weirline.plans.scans import with_row_numbers
from weirline.plans.shapes import cut_lineage
from weirline.sources.folders import Folder
from weirline.sources.tables import write_table

SHARD_BYTES = 16 * 2**20
HASH_BITS = 64
# Number of split levels resolved in each pass over the document sizes.
BITS_PER_PASS = 8


def _hash_and_size_columns() -> list[Column]:
    return [
        xxhash64("doc_id", "text").alias("hash"),
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
    ]


def _bucket_name(hash_col: str, depth: Column) -> Column:
    return concat(lit("b"), left(lpad(F.bin(hash_col), HASH_BITS, "0"), depth))


def _candidate_leaf_buckets(entries: DataFrame, depth: int) -> DataFrame:
    """For each ``cell`` at this pass's maximum depth, list every bucket from ``depth`` to it as a candidate ``leaf``."""
    max_depth = lit(depth + BITS_PER_PASS)
    cells = entries.groupBy(_bucket_name("hash", max_depth).alias("cell")).agg(
        F.sum("n_bytes").alias("n_bytes"),
        count("*").alias("n_docs"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    paths = cells.withColumn("depth", explode(sequence(lit(depth), max_depth)))
    paths = paths.withColumn("shard", _bucket_name("lowest", col("depth")))
    shard_window = Window.partitionBy("shard")
    shard_bytes = F.sum("n_bytes").over(shard_window).alias("shard_bytes")
    return paths.select(
        "cell",
        struct(
            "depth",
            "shard",
            shard_bytes,
            F.sum("n_docs").over(shard_window).alias("shard_docs"),
        ).alias("leaf"),
        (
            F.min("lowest").over(shard_window) == F.max("highest").over(shard_window)
        ).alias("indivisible"),
    )


def _hash_documents(docs: DataFrame, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Return the packed rows with ``hash`` and ``n_bytes``, and a materialized projection of those two columns."""
    rows = pack_row(docs, *_hash_and_size_columns())
    entries = cut_lineage(docs.select(*_hash_and_size_columns()))
    exceeds_limit = (col("count") > 1) & (col("count") * col("n_bytes") > max_bytes)
    hot_keys = broadcast_if_small(
        entries.groupBy("hash", "n_bytes").count().filter(exceeds_limit).select("hash")
    )
    if hot_keys.isEmpty():
        return rows, entries
    duplicates = cut_lineage(
        rows.join(hot_keys, "hash", "left_semi").withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    salted = with_row_numbers(
        duplicates, ["hash"], number_order("serial"), "copy"
    ).withColumn("hash", xxhash64("hash", "copy"))
    rows = rows.join(hot_keys, "hash", "left_anti").unionByName(
        salted.select(rows.columns)
    )
    return rows, cut_lineage(rows.select(entries.columns))


def _build_shard_directory(entries: DataFrame, max_bytes: int) -> DataFrame:
    """Return one row per non-empty shard: ``depth``, ``shard``, ``shard_bytes``, ``shard_docs``, ``oversized``."""
    leaves = []
    for depth in range(0, HASH_BITS, BITS_PER_PASS):
        valid_leaf = when(
            (col("leaf.shard_bytes") <= max_bytes) | col("indivisible"), col("leaf")
        )
        cells = cut_lineage(
            _candidate_leaf_buckets(entries, depth)
            .groupBy("cell")
            .agg(F.min(valid_leaf).alias("leaf"))
        )
        leaves.append(cells.filter(col("leaf").isNotNull()).select("leaf.*"))
        cells_to_split = cells.filter(col("leaf").isNull()).select("cell")
        if cells_to_split.isEmpty():
            break
        in_cell = _bucket_name("hash", lit(depth + BITS_PER_PASS)) == col("cell")
        entries = cut_lineage(
            entries.join(broadcast_if_small(cells_to_split), in_cell, "left_semi")
        )
    directory = reduce(DataFrame.unionByName, leaves).distinct()
    return cut_lineage(
        directory.withColumn("oversized", col("shard_bytes") > max_bytes)
    )


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``n_bytes``, the ``shard``, and that shard's ``depth``, ``shard_bytes``, ``shard_docs`` and ``oversized``.

    Sizes are UTF-8 bytes of text (0 for null), and ``max_bytes`` is inclusive. A shard is ``oversized`` only if it
    holds a single document that exceeds the limit by itself. Duplicate rows are preserved.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    rows, entries = _hash_documents(docs, max_bytes)
    directory = _build_shard_directory(entries, max_bytes)
    depths = [row.depth for row in directory.select("depth").distinct().collect()] or [
        0
    ]
    prefixes = explode(array(*(_bucket_name("hash", lit(depth)) for depth in depths)))
    assigned = rows.withColumn("shard", prefixes).join(
        broadcast_if_small(directory), "shard"
    )
    return unpack_row(assigned, "n_bytes", *directory.columns)


def write_shards(
    docs: DataFrame, folder: Folder, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write each shard as Parquet to ``<folder>/shard=<name>``, and return the rows of ``assign_shards`` as stored."""
    return write_table(
        assign_shards(docs, max_bytes).hint("rebalance", "shard"), folder, ["shard"]
    )
