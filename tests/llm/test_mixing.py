"""Test source mixing against a reference that reads each source sequentially up to its word budget."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    row_multiset,
    documents,
    get_executed_plan,
    random_text,
    split_words,
)
from weirline.llm import queries
from weirline.llm.mixing import cyclic_weights, draw_mix, plan_mix
from weirline.plans import shapes
from weirline.session import defaulting

WEIGHTS_SCHEMA = "source string, weight double"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def expected_source_targets(sizes: dict) -> dict:
    uncapped_weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([1, 2, 3])
        )
    )
    targets, remaining = {}, sum(sizes.values())
    while True:
        shares = {
            source: Fraction(remaining * w, sum(uncapped_weights.values()))
            for source, w in uncapped_weights.items()
        }
        sources_over_cap = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return targets | shares
        for source in sources_over_cap:
            targets[source] = 3 * sizes[source]
            remaining -= targets[source]
            del uncapped_weights[source]


def assert_read_in_order(plan_df):
    rows_by_source = defaultdict(list)
    for row in plan_df.orderBy("words_before", "size").collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in expected_source_targets(sizes).items():
        rows, remaining = rows_by_source[source], math.floor(target + Fraction(1, 2))
        assert [row.words_before for row in rows] == [
            0,
            *accumulate(row.size for row in rows[:-1]),
        ]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(float(target)))
            for row in rows
        )
        expected_word_counts = [0] * len(rows)
        row_iter = cycle(enumerate(rows))
        while remaining:
            i, row = next(row_iter)
            expected_word_counts[i] += min(remaining, row.size)
            remaining -= min(remaining, row.size)
        assert [row.taken for row in rows] == expected_word_counts


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "B", "a", "é", "￿", "😀", None], [60, 1, 8, 2, 15, 5, 9], k=600
    )
    rows = [
        (doc_id, random_text(rng, rng.randrange(40)), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).cache()


@pytest.mark.parametrize("table", ["docs", "odd_docs", "no_docs"])
def test_each_source_is_sampled_to_exact_word_budget(request, table):
    df = request.getfixturevalue(table)
    plan_df = plan_mix(df, cyclic_weights(df))
    assert row_multiset(plan_df, "doc_id", "size") == Counter(
        (row.doc_id, len(split_words(row.text))) for row in df.collect()
    )
    assert_read_in_order(plan_df)


def test_sample_depends_on_seed_but_not_partitioning(docs):
    def sample(df, seed):
        return row_multiset(
            plan_mix(df, cyclic_weights(df), seed=seed), "doc_id", "taken"
        )

    assert sample(docs, 0) == sample(docs.repartition(7), 0) != sample(docs, 1)


@pytest.mark.parametrize("table", ["docs", "odd_docs"])
def test_sampled_words_match_mix_plan(request, table):
    df = request.getfixturevalue(table)
    expected = Counter()
    actual = Counter()
    words_by_doc = {
        (row.doc_id, len(split_words(row.text))): split_words(row.text)
        for row in df.collect()
    }
    for row in plan_mix(df, cyclic_weights(df)).collect():
        expected.update(
            (row.doc_id, word)
            for word in (3 * words_by_doc[row.doc_id, row.size])[: row.taken]
        )
    mixed_df = draw_mix(df, cyclic_weights(df))
    for row in mixed_df.collect():
        actual.update((row.doc_id, word) for word in split_words(row.text))
    assert actual == expected
    assert mixed_df.columns == df.columns


@pytest.mark.parametrize(
    ("budget", "expected"), [(0, []), (5, ["a b", "a b", "a"]), (8, ["a b"] * 4)]
)
def test_budget_cutoff_within_duplicate_rows(spark, budget, expected):
    docs = spark.createDataFrame([(1, "a b", "en", "web")] * 4, DOCUMENTS_SCHEMA)
    assert row_multiset(
        draw_mix(docs, cyclic_weights(docs), budget), "text"
    ) == Counter((text,) for text in expected)


def test_duplicate_rows_do_not_cause_partition_skew(spark, monkeypatch):
    monkeypatch.setattr(shapes, "RANGE_CHUNK", 100)
    docs = spark.range(9000).selectExpr(
        "1L AS doc_id", "'a b' AS text", "'web' AS source"
    )
    with defaulting(spark, NO_COALESCE_CONF):
        plan_df, mixed_df = (
            mix_fn(docs, cyclic_weights(docs), budget=12_001)
            for mix_fn in (plan_mix, draw_mix)
        )
        assert row_multiset(plan_df, "taken") == {(2,): 6000, (1,): 1, (0,): 2999}
        assert row_multiset(mixed_df, "text") == {("a b",): 6000, ("a",): 1}
        for df in plan_df, mixed_df:
            rows_per_partition = row_multiset(df.select(spark_partition_id()))
            assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_many_sources_are_ranked_in_parallel(spark):
    sources = [*sorted(f"host{n}" for n in range(1000)), None]
    docs = spark.createDataFrame(
        [(source,) for source in reversed(sources * 2)], "source string"
    )
    with defaulting(spark, NO_COALESCE_CONF):
        weights = cyclic_weights(docs)
        assert row_multiset(weights) == Counter(zip(sources, cycle([1, 2, 3])))
    assert "SinglePartition" not in get_executed_plan(weights)


def test_upsamples_small_source_and_truncates_last_copy(spark):
    docs = documents(spark, [" one\ttwo  three "]).selectExpr(
        "*", "length(text) AS n_chars"
    )
    mixed_df = draw_mix(docs, cyclic_weights(docs), budget=8)
    assert row_multiset(mixed_df, "text", "n_chars") == {
        (" one\ttwo  three ", 16): 2,
        (" one\ttwo", 8): 1,
    }


def test_sources_without_positive_weight_are_not_sampled(spark, docs):
    weights = spark.createDataFrame(
        [("hot", 1.0), ("hot", 3.0), (None, 1.0), ("a", -1.0), ("B", None)],
        WEIGHTS_SCHEMA,
    )
    word_counts_df = (
        plan_mix(docs, weights, budget=400)
        .groupBy("source")
        .sum("taken")
        .filter("`sum(taken)` > 0")
    )
    assert dict(word_counts_df.collect()) == {"hot": 300, None: 100}


def test_job_matches_sequential_reference(spark, larger_sample_dir):
    assert_read_in_order(queries.source_mix(spark, larger_sample_dir))
