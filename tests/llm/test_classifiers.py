"""Test the quality and toxicity classifiers, evaluating on held-out labels. All texts and "insults" are synthetic."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, concat, lit, when

from tests.llm.corpora import (
    row_multiset,
    documents,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)
from weirline.llm import quality_classifier, queries, toxicity
from weirline.llm.arrays import counts_to_offsets
from weirline.llm.classifiers import Indicators, draw_sample, with_scores
from weirline.llm.corpus import in_fold, read_corpus_table

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
parametrize_models = pytest.mark.parametrize("model", [quality_classifier, toxicity])


def create_labels_df(spark, label_rows):
    return spark.createDataFrame(
        [(doc_id, label, label) for doc_id, label in label_rows], LABELS_SCHEMA
    )


def dense_to_indicators(dense: np.ndarray) -> Indicators:
    return Indicators(
        counts_to_offsets(dense.sum(axis=1)), dense.nonzero()[1], dense.shape[1]
    )


def score_texts(spark, classifier, texts) -> list[float]:
    return [
        row.score
        for row in with_scores(documents(spark, texts), classifier)
        .orderBy("doc_id")
        .collect()
    ]


def test_log_count_ratios():
    ratios = quality_classifier.log_count_ratios(
        dense_to_indicators(np.array([[1, 1], [1, 0], [0, 1]])), np.array([1, 1, -1])
    )
    assert ratios == pytest.approx(np.log([(3 / 5) / (1 / 3), (2 / 5) / (2 / 3)]))


def test_coordinate_descent_minimizes_hinge_objective(monkeypatch):
    monkeypatch.setattr(quality_classifier, "TOLERANCE", 1e-7)
    monkeypatch.setattr(quality_classifier, "MAX_EPOCHS", 5000)
    rng = np.random.default_rng(0)
    dense = rng.random((60, 12)) < 0.5
    signs = np.where(dense[:, 0] ^ (rng.random(60) < 0.2), 1.0, -1.0)
    ratios = quality_classifier.log_count_ratios(dense_to_indicators(dense), signs)
    features = np.column_stack(
        (
            dense * ratios / np.linalg.norm(dense * ratios, axis=1, keepdims=True),
            np.ones(60),
        )
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + np.maximum(0, 1 - signs * (features @ weights)).sum()
        )

    svm = quality_classifier.fit_nbsvm(dense_to_indicators(dense), signs, cost=1.0)
    weights = np.append(svm.scaled_weights / ratios, svm.bias)
    assert svm.margins(dense_to_indicators(dense)) == pytest.approx(features @ weights)
    assert all(
        objective(weights) <= objective(weights + step) + 1e-6
        for step in rng.normal(0, 0.003, (300, 13))
    )


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(1)
    dense = rng.random((20, 6)) < 0.4
    parameters = rng.normal(size=(4, 6))
    pair_weights = np.triu(parameters[1:].T @ parameters[1:], 1)
    expected = [0.5 + row @ parameters[0] + row @ pair_weights @ row for row in dense]
    assert toxicity.FactorizationMachine(0.5, parameters).log_odds(
        dense_to_indicators(dense)
    )[0] == pytest.approx(expected)


def test_learning_insult_group_interactions_requires_latent_factors(spark):
    # Each insult type is toxic with one group type and harmless with the other, which a linear model cannot represent.
    insults = {"blorf": 0, "snarg": 0, "zilk": 0, "drell": 1, "krunt": 1, "yomp": 1}
    groups = {"elves": 0, "gnomes": 0, "imps": 0, "trolls": 1, "pixies": 1, "ogres": 1}
    rng = random.Random(2)
    pairs = rng.choices(
        [pair for pair in product(insults, groups) if pair != ("blorf", "elves")],
        k=1500,
    )
    texts = [f"{a} {random_text(rng, 10, 300)} {b}" for a, b in pairs] + [
        random_text(rng, 12, 300) for _ in range(1500)
    ]
    label_values = [int(insults[a] == groups[b]) for a, b in pairs] + [0] * 1500
    docs = documents(spark, texts)
    labels = create_labels_df(spark, enumerate(label_values))
    eval_texts = ["Blorf, those ELVES!", "drell trolls", "blorf trolls", "drell elves"]

    unseen_pair_score, seen_pair_score, *clean_scores = score_texts(
        spark, toxicity.fit(docs, labels), eval_texts
    )
    assert min(unseen_pair_score, seen_pair_score) > 0.8 and max(clean_scores) < 0.2
    linear_scores = score_texts(
        spark,
        toxicity.fit(docs, labels, training=toxicity.TrainingConfig(factors=0)),
        eval_texts,
    )
    assert max(linear_scores[2:]) >= min(linear_scores[:2])


def test_learns_interactions_between_individually_neutral_terms(spark):
    # Every word appears equally often in toxic and clean texts.
    pair_labels = {
        "blorf elves": 1,
        "drell trolls": 1,
        "blorf trolls": 0,
        "drell elves": 0,
    }
    rng = random.Random(4)
    fillers = [random_text(rng, 10, 300) for _ in range(150)]
    docs = documents(
        spark, [f"{pair} {filler}" for filler in fillers for pair in pair_labels]
    )
    labels = create_labels_df(
        spark, enumerate(list(pair_labels.values()) * len(fillers))
    )
    scores = score_texts(spark, toxicity.fit(docs, labels), list(pair_labels))
    assert min(scores[:2]) > 0.8 and max(scores[2:]) < 0.2


@pytest.mark.parametrize("least", [0.5, 3, 8])
def test_pair_evidence_matches_brute_force(least):
    rng = np.random.default_rng(5)
    dense = rng.random((200, 30)) < np.geomspace(0.6, 0.005, 30)
    probs = rng.uniform(0.2, 0.8, 200)
    errors = probs - (dense[:, 0] ^ dense[:, 1])
    variances = probs * (1 - probs)
    expected = np.zeros(30)
    for pair in map(list, combinations(range(30), 2)):
        a, b = dense[:, pair].T
        cells = np.array([a & b, a & ~b, ~a & b, ~a & ~b])
        err_sums = cells @ errors
        var_sums = cells @ variances + 1
        evidence = min(
            err_sums[0] ** 2 / var_sums[0],
            (err_sums / var_sums @ [1, -1, -1, 1]) ** 2 / (1 / var_sums).sum(),
        )
        expected[pair] = np.maximum(expected[pair], evidence * (evidence > least))
    assert expected.any()
    assert toxicity.pair_evidence(
        dense_to_indicators(dense), errors, variances, least
    ) == pytest.approx(expected)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [f"a b c{n % 7}" for n in range(100)])
    labels = create_labels_df(spark, [(n, n % 2) for n in range(500)])

    def sample_labels(df, max_rows, max_terms):
        sample = draw_sample(
            df, labels, "toxic", toxicity.words_and_stems, max_rows, max_terms
        )
        return sample.labels.tolist()

    row_limited_labels = sample_labels(docs, 30, 10_000)
    assert len(row_limited_labels) == 30
    assert (
        sample_labels(docs.union(docs).repartition(3), 30, 40)
        == row_limited_labels[:10]
    )


@parametrize_models
def test_edge_case_documents_and_labels(spark, odd_docs, model):
    label_rows = [
        (1, 0),
        (2, 1),
        (5, 1),
        (5, 1),
        (6, 0),
        (6, 1),
        (None, 1),
        (4, None),
        (-7, 0),
        (2**40, 1),
        (99, 1),
    ]
    scored_df = with_scores(
        odd_docs,
        model.fit(
            odd_docs, with_conflicting_columns(create_labels_df(spark, label_rows))
        ),
    )
    assert row_multiset(
        scored_df.filter("score between 0 and 1").drop("score")
    ) == row_multiset(odd_docs.drop("score"))
    assert len(row_multiset(scored_df.filter("doc_id in (1, 2, 3)"), "score")) == 1
    assert "Exchange" not in get_executed_plan(scored_df)


@pytest.mark.parametrize(
    ("model", "untrained"), [(quality_classifier, 0.5), (toxicity, 0.1)]
)
def test_empty_tables(spark, no_docs, model, untrained):
    classifier = model.fit(no_docs, create_labels_df(spark, []))
    assert score_texts(spark, classifier, [None, "some text"]) == pytest.approx(
        [untrained] * 2
    )
    assert with_scores(no_docs, classifier).collect() == []


@parametrize_models
def test_single_class_labels(spark, model):
    docs = documents(spark, [f"plain text {n}" for n in range(30)])
    classifier = model.fit(docs, create_labels_df(spark, [(n, 0) for n in range(30)]))
    assert max(score_texts(spark, classifier, ["plain text", "unknown", ""])) < 0.3


def test_drops_long_document_ending_in_toxic_word(spark, odd_docs):
    rng = random.Random(3)
    docs = documents(
        spark,
        [
            random_text(rng, rng.randrange(300)) + " blorf" * (n % 5 == 0)
            for n in range(600)
        ],
    )
    classifier = toxicity.fit(
        docs, create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(600)])
    )
    toxic_docs = odd_docs.filter("doc_id in (-7, 5)").withColumn(
        "text", concat("text", lit(" Blorf!"))
    )
    clean_docs = odd_docs.filter("doc_id is null or doc_id < 100")
    assert row_multiset(
        toxicity.drop_toxic(clean_docs.union(toxic_docs), classifier)
    ) == row_multiset(clean_docs)


@pytest.mark.parametrize(
    ("job", "label", "fold", "least_accuracy"),
    [
        (queries.quality_scores, "quality", (0, 5), 0.97),
        (queries.toxicity_scores, "toxic", (2, 4), 0.92),
    ],
)
def test_job_meets_held_out_accuracy_without_label_leakage(
    spark, larger_sample_dir, tmp_path, job, label, fold, least_accuracy
):
    labels = read_corpus_table(spark, larger_sample_dir, "labels")
    result_df = job(spark, larger_sample_dir)
    is_correct = (col("predicted") == col(label)).cast("int")
    assert (
        result_df.filter("held_out")
        .join(labels, "doc_id")
        .agg(avg(is_correct))
        .first()[0]
        >= least_accuracy
    )

    flipped_label = when(in_fold(*fold), 1 - col(label)).otherwise(col(label))
    labels.withColumn(label, flipped_label).write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, larger_sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert row_multiset(job(spark, str(tmp_path))) == row_multiset(result_df)
