"""Test that each pipeline stage processes the previous stage's output and preserves its input columns."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

import corpus_pipeline
from tests.llm.corpora import row_multiset
from weirline.llm.corpus import read_corpus_table, stored, word_count


def run_stages_separately(spark, docs, data_dir, folder) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = stored(stage(spark, docs, data_dir), folder / name)
    return results


def test_injected_documents_are_dropped_at_expected_stages(
    spark, larger_sample_dir, folder
):
    docs, labels, benchmark = (
        read_corpus_table(spark, larger_sample_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    clean_docs = docs.join(
        labels.filter("toxic = 0 and quality = 1"), "doc_id", "left_semi"
    )
    longest_text = clean_docs.orderBy(desc("n_chars")).first().text
    # Synthetic cases: toxic text, an exact duplicate, a near-duplicate, and a leaked benchmark item.
    injected_texts = {
        9001: "You stupid idiot, you pathetic loser.",
        9002: longest_text,
        9003: f"{longest_text} again",
        9004: f"Question: {benchmark.first().text}",
    }
    rows = [
        (doc_id, text, "en", "src0", len(text))
        for doc_id, text in injected_texts.items()
    ]
    results = run_stages_separately(
        spark,
        docs.union(spark.createDataFrame(rows, docs.schema)),
        larger_sample_dir,
        folder,
    )

    ids_by_stage = {
        name: {doc_id for (doc_id,) in row_multiset(df, "doc_id")}
        for name, df in results.items()
    }
    assert [sorted(ids & set(injected_texts)) for ids in ids_by_stage.values()] == [
        [9002, 9003, 9004],
        [9004],
        [],
        [],
        [],
    ]
    assert (
        clean_docs.filter(col("doc_id").isin(ids_by_stage["toxicity"])).count()
        >= 0.98 * clean_docs.count()
    )
    n_words_in, n_words_out = (
        results[name].agg(F.sum(word_count())).first()[0]
        for name in ("decontamination", "mixing")
    )
    assert n_words_out == pytest.approx(n_words_in, abs=10)
    assert (
        1 < max(row_multiset(results["mixing"], "doc_id").values()) <= 3
        and ids_by_stage["mixing"] < ids_by_stage["decontamination"]
    )
    assert row_multiset(results["sharding"], *docs.columns) == row_multiset(
        results["mixing"]
    )


@pytest.mark.parametrize(
    ("table", "ids"), [("odd_docs", {4, 5, 6, None, -7, 2**40}), ("no_docs", set())]
)
def test_edge_case_and_empty_tables(spark, request, tmp_path, folder, table, ids):
    docs = request.getfixturevalue(table)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", lit(0).alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame([(None, None)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    *intermediate_dfs, sharded_df = run_stages_separately(
        spark, docs, str(tmp_path), folder / "stages"
    ).values()
    assert all(df.dtypes == docs.dtypes for df in intermediate_dfs)
    assert set(row_multiset(sharded_df, "doc_id", "shard")) == {
        (doc_id, "b") for doc_id in ids
    }


def test_run_reports_correct_shard_sizes(spark, sample_dir):
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += len(row.text.encode())
    assert rows and all(row.shard_bytes == shard_sizes[row.shard] for row in rows)
