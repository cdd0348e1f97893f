"""Test shard assignment against a reference that recursively splits hash buckets."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, row_number, when, xxhash64

from tests.llm.corpora import row_multiset, documents, random_text
from weirline.llm import queries
from weirline.llm.corpus import read_corpus_table
from weirline.llm.sharding import assign_shards, write_shards

SHARD_COLUMNS = ["doc_id", "shard", "shard_bytes", "oversized"]


def reference_shard_assignments(docs, max_bytes) -> Counter:
    def split_bucket(entries, prefix):
        total_bytes = sum(size for _, _, size in entries)
        if total_bytes <= max_bytes or len(entries) == 1:
            return [
                (doc_id, f"b{prefix}", total_bytes, total_bytes > max_bytes)
                for doc_id, _, _ in entries
            ]
        children = {
            prefix
            + bit: [entry for entry in entries if entry[1].startswith(prefix + bit)]
            for bit in "01"
        }
        return [
            assignment
            for child_prefix, child in children.items()
            for assignment in split_bucket(child, child_prefix)
        ]

    duplicate_window = Window.partitionBy("doc_id", "text")
    base_hash = xxhash64("doc_id", "text")
    needs_salt = (count("*").over(duplicate_window) > 1) & (
        F.sum(octet_length("text")).over(duplicate_window) > max_bytes
    )
    salt = row_number().over(duplicate_window.orderBy("doc_id")).cast("bigint")
    rows = docs.select(
        "doc_id",
        when(needs_salt, xxhash64(base_hash, salt)).otherwise(base_hash),
        "text",
    ).collect()
    return Counter(
        split_bucket(
            [
                (doc_id, f"{row_hash % 2**64:064b}", len((text or "").encode()))
                for doc_id, row_hash, text in rows
            ],
            "",
        )
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    return documents(
        spark, [random_text(rng, int(rng.paretovariate(1))) for _ in range(1500)]
    ).cache()


@pytest.mark.parametrize("limit", [40, 3000, 10**9])
def test_only_oversized_buckets_split(docs, limit):
    assert row_multiset(
        assign_shards(docs, limit), *SHARD_COLUMNS
    ) == reference_shard_assignments(docs, limit)


def test_bucket_at_size_limit_is_not_split(spark):
    assert row_multiset(
        assign_shards(documents(spark, ["é", "abc"]), 5), "shard", "shard_bytes"
    ) == {("b", 5): 2}


def test_duplicate_rows_are_spread_across_shards_within_size_limit(spark, docs):
    duplicates_df = spark.range(40_000).selectExpr(
        "7L", "'again'", "string(id)", "'web'"
    )
    corpus_df = docs.union(duplicates_df)
    sharded_df = assign_shards(corpus_df, 30_000).cache()
    shard_sizes = (
        sharded_df.groupBy("shard", "shard_bytes")
        .agg(F.sum(octet_length("text")))
        .collect()
    )
    assert all(
        reported_bytes == actual_bytes <= 30_000
        for _, reported_bytes, actual_bytes in shard_sizes
    )
    assert row_multiset(sharded_df, *docs.columns) == row_multiset(corpus_df)
    assert row_multiset(sharded_df, *SHARD_COLUMNS) == row_multiset(
        assign_shards(corpus_df.repartition(5), 30_000), *SHARD_COLUMNS
    )


def test_corpus_growth_moves_documents_only_to_descendant_shards(docs):
    before = dict(
        assign_shards(docs.filter("doc_id < 1000"), 3000)
        .select("doc_id", "shard")
        .collect()
    )
    after = dict(assign_shards(docs, 3000).select("doc_id", "shard").collect())
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] == shard for doc_id, shard in before.items())
        < len(before)
    )


def test_edge_case_documents_are_written_intact_and_partitioned_by_shard(
    odd_docs, folder
):
    written_df = write_shards(odd_docs, folder / "shards", 1000)
    assert row_multiset(written_df, *SHARD_COLUMNS) == reference_shard_assignments(
        odd_docs, 1000
    )
    assert row_multiset(written_df, "doc_id", "text", "hash", "`a.b`") == row_multiset(
        odd_docs, "doc_id", "text", "hash", "`a.b`"
    )
    partition_dirs = {shard.name for shard in (folder / "shards").glob("shard=*")}
    assert partition_dirs == {
        f"shard={shard}" for (shard,) in row_multiset(written_df, "shard")
    }


def test_empty_table(no_docs, folder):
    assert write_shards(no_docs, folder / "shards").select(*SHARD_COLUMNS).isEmpty()


def test_shard_manifest_lists_every_document(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    assert row_multiset(
        queries.shard_manifest(spark, sample_dir), *SHARD_COLUMNS
    ) == reference_shard_assignments(docs, 16 * 2**20)
