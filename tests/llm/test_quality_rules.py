"""Test quality metrics against a Python reference, and cutoff calibration against the exact binomial test."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    get_executed_plan,
    split_words,
)
from weirline.llm import queries
from weirline.llm.corpus import read_corpus_table
from weirline.llm.quality_rules import (
    Rule,
    allowed_rejections,
    apply_cutoffs,
    calibrate_cutoffs,
    compute_quality_metrics,
)

COUNTS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"
ONE_RULE = [Rule("noise", "noise")]


def reference_quality_metrics(doc_id, text) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def create_labelled_noise(spark, rows):
    """Build the metrics and labels DataFrames from (stratum, noise, quality) tuples."""
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    df = spark.createDataFrame(
        rows_with_ids, "doc_id bigint, stratum string, noise double, quality int"
    )
    return df.drop("quality").withColumn("base_failed", lit(False)), df.select(
        "doc_id", "quality"
    )


def test_metrics_match_reference_for_edge_case_documents(odd_docs):
    assert row_multiset(compute_quality_metrics(odd_docs), *COUNTS) == Counter(
        reference_quality_metrics(*row[:2]) for row in edge_case_rows()
    )


def test_metrics_match_reference_for_repetitive_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "ab ", "\n", "#\r\n", " "], k=rng.randrange(120))
        )
        for _ in range(200)
    ]
    assert row_multiset(
        compute_quality_metrics(documents(spark, texts)), *COUNTS
    ) == Counter(reference_quality_metrics(*row) for row in enumerate(texts))


def test_allowed_rejections_match_exact_binomial_tail(spark):
    def reference_allowed_rejections(trials, risk, level):
        probability, tail = Fraction(str(risk)), 0
        for k in range(trials + 1):
            tail += (
                math.comb(trials, k)
                * probability**k
                * (1 - probability) ** (trials - k)
            )
            if tail > level:
                return k - 1

    cases = [
        (n, risk, level)
        for n in (0, 1, 58, 59, 300, 2500)
        for risk in (0.05, 0.3)
        for level in (0.05, 1e-4)
    ]
    cases_df = spark.createDataFrame(cases, "trials bigint, risk double, level double")
    actual_df = cases_df.select("*", allowed_rejections(*map(col, cases_df.columns)))
    assert row_multiset(actual_df) == Counter(
        (*case, reference_allowed_rejections(*case)) for case in cases
    )


def test_false_rejection_rate_is_within_limit_in_every_stratum(spark):
    # Noise is uniform for good documents, so cutoff c has a true false-rejection rate of 1 - c.
    # The bad documents push calibration towards the lowest allowed cutoff.
    rng = random.Random(2)
    rows = [(f"s{n}", rng.random(), 1) for n in range(20) for _ in range(400)]
    rows += [(f"s{n}", rng.uniform(0.7, 1), 0) for n in range(20) for _ in range(400)]
    cutoffs = calibrate_cutoffs(
        *create_labelled_noise(spark, rows), ONE_RULE, max_false_rejection=0.1
    ).collect()
    assert len(cutoffs) == 20
    assert all(
        0.9 <= row.cutoff < 0.99 and row.good_rejected <= row.allowed for row in cutoffs
    )


def test_more_strata_require_more_labels(spark):
    # Zero rejections in 59 good documents rule out a 5% rate at significance level 0.05, but not at 0.025.
    single_stratum = [("a", 0.1, 1)] * 59 + [("a", 0.9, 0)]
    assert row_multiset(
        calibrate_cutoffs(*create_labelled_noise(spark, single_stratum), ONE_RULE),
        "cutoff",
    ) == {(0.5,): 1}
    assert calibrate_cutoffs(
        *create_labelled_noise(spark, [*single_stratum, ("b", 0.1, 1)]), ONE_RULE
    ).isEmpty()


def test_cutoffs_apply_per_stratum_and_values_at_cutoff_pass(spark):
    rows = [(None, 0.2, 1)] * 200 + [
        (None, 0.5, 0),
        (None, None, None),
        ("few", 0.2, 1),
        ("few", 0.5, 0),
    ]
    rows += [(None, 0.35, None), (None, 0.351, None)]
    metrics_df, labels_df = create_labelled_noise(spark, rows)
    verdicts_df = apply_cutoffs(
        metrics_df,
        calibrate_cutoffs(metrics_df, labels_df.union(labels_df), ONE_RULE),
        ONE_RULE,
    )
    rejected = row_multiset(
        verdicts_df.filter("not kept"), "stratum", "noise", "failed_rules"
    )
    assert rejected == {(None, 0.351, "noise"): 1, (None, 0.5, "noise"): 1}


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_only_base_check_applies_without_usable_labels(spark, request, table):
    metrics_df = compute_quality_metrics(request.getfixturevalue(table))
    cutoffs_df = calibrate_cutoffs(
        metrics_df, spark.createDataFrame([(5, None), (None, 0), (6, 1)], LABELS_SCHEMA)
    )
    expected_df = metrics_df.select("doc_id", ~col("base_failed"))
    assert row_multiset(
        apply_cutoffs(metrics_df, cutoffs_df), "doc_id", "kept"
    ) == row_multiset(expected_df)


def test_job_rejects_low_quality_docs_beyond_base_check_without_python_udfs(
    spark, larger_sample_dir
):
    docs = read_corpus_table(spark, larger_sample_dir, "documents")
    verdicts_df = queries.quality_verdicts(spark, larger_sample_dir)
    assert row_multiset(verdicts_df, *COUNTS) == Counter(
        reference_quality_metrics(row.doc_id, row.text) for row in docs.collect()
    )
    labelled_df = verdicts_df.filter("not base_failed").join(
        read_corpus_table(spark, larger_sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = row_multiset(labelled_df, "quality", "kept")
    assert confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]
    assert "Python" not in get_executed_plan(
        compute_quality_metrics(docs)
    ) + get_executed_plan(verdicts_df)
