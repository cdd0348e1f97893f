"""Test that GRU gradients, scores and token counts match reference values and training beats the unigram baseline."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpora import ascii_lower, documents, split_words
from weirline.llm import gru, queries
from weirline.llm.corpus import in_fold, read_corpus_table
from weirline.llm.gru import END_TOKEN, Network, NetworkShape
from weirline.llm.language_model import TrainingConfig, fit, score

SHAPE = NetworkShape(width=3, class_bounds=(0, 1, 2, 4, 7))
SMALL_SETTINGS = TrainingConfig(
    network_words=4, sent_words=50, classes=2, waves=1, updates=8
)


@pytest.fixture
def network() -> Network:
    n_params = sum(n_rows * n_cols for n_rows, n_cols in SHAPE.blocks())
    return Network(SHAPE, np.random.default_rng(0).normal(size=n_params))


def reference_sequence_score(network: Network, tokens) -> float:
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state = np.zeros(SHAPE.width)
    prev_token = END_TOKEN
    total = 0.0
    for token in tokens:
        input_proj = np.split(
            network.input_weights @ network.embedding[:, prev_token]
            + network.gate_bias[:, 0],
            3,
        )
        state_proj = np.split(network.state_weights @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - state_proj[gate])) for gate in (0, 1)
        )
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id = network.classes[token]
        low, high = SHAPE.class_bounds[class_id : class_id + 2]
        total += log_softmax(network.class_weights @ state + network.class_bias[:, 0])[
            class_id
        ]
        total += log_softmax(
            network.token_weights[low:high] @ state + network.token_bias[low:high, 0]
        )[token - low]
        prev_token = token
    return total


def assert_unigram_columns(scores, docs, train_docs):
    def tokenize(row):
        return [*split_words(ascii_lower(row.text)), None]

    counts = Counter(token for row in train_docs.collect() for token in tokenize(row))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for row in docs.collect():
        token_counts = [counts[token] for token in tokenize(row)]
        base_score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                str(row.doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                base_score,
            )
        )
    actual = [
        (str(row.doc_id), row.n_tokens, row.n_known, row.base_score) for row in scores
    ]
    assert sorted(actual) == [
        (*fields, pytest.approx(base_score, rel=1e-10))
        for *fields, base_score in sorted(expected)
    ]


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    state = rng.normal(size=(3, 4))
    window = rng.integers(7, size=(6, 4))

    def loss(delta):
        return Network(SHAPE, network.flat + delta).backpropagate(state, window)[0]

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(network.flat))
    ]
    assert network.backpropagate(state, window)[1] == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_hidden_state_persists_across_windows_and_resets_between_texts(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "SCORE_WINDOW", 5)
    rng = np.random.default_rng(2)
    texts = [
        np.append(rng.integers(1, 7, size=length), END_TOKEN)
        for length in (3, 0, 90, 3, 17)
    ]
    actual = network.log_likelihoods(
        np.concatenate(texts), np.array(list(map(len, texts)))
    )
    assert actual == pytest.approx(
        [reference_sequence_score(network, text) for text in texts]
    )


def test_class_factored_probabilities_sum_to_one(network):
    assert np.exp(
        network.log_likelihoods(np.arange(7), np.ones(7, int))
    ).sum() == pytest.approx(1)


def test_averaged_replicas_learn_long_range_dependencies(spark, folder):
    texts = ["cat x x x purrs", "dog x x x barks", "cat x x x barks", "dog x x x purrs"]
    config = TrainingConfig(
        waves=2, replica_tokens=1200, window=8, updates=150, rate=0.05
    )
    model = fit(documents(spark, texts[:2] * 4000), folder, config)
    scores = [
        row.score
        for row in score(documents(spark, texts), model).orderBy("doc_id").collect()
    ]
    assert min(scores[:2]) > -1 and max(scores[2:]) < min(scores[:2]) - 1


def test_learns_order_of_words_outside_network_vocabulary(spark, folder):
    texts = [
        "x cat x purrs",
        "x dog x barks",
        "x purrs x cat",
        "x cat x barks",
        "x unseen x purrs",
    ]
    base_config = TrainingConfig(
        network_words=1, waves=1, window=8, updates=300, rate=0.05
    )

    def fit_and_score(name, config):
        model = fit(documents(spark, texts[:2] * 2000), folder / name, config)
        return [
            row.score for row in sorted(score(documents(spark, texts), model).collect())
        ]

    broadcast_scores = fit_and_score("sent", base_config)
    assert (
        min(broadcast_scores[:2]) > -1
        and max(broadcast_scores[2:]) < min(broadcast_scores[:2]) - 1
    )
    assert fit_and_score("joined", replace(base_config, sent_words=1)) == pytest.approx(
        broadcast_scores, rel=1e-5
    )


def test_untrained_network_matches_unigram_scores_for_all_word_categories(
    odd_docs, folder
):
    train_docs = odd_docs.filter("doc_id in (1, 5, 6)")
    model = fit(
        train_docs,
        folder,
        TrainingConfig(network_words=4, sent_words=50, waves=1, rate=0.0),
    )
    scores = score(odd_docs, model).collect()
    assert_unigram_columns(scores, odd_docs, train_docs)
    assert [row.score for row in scores] == pytest.approx(
        [row.base_score for row in scores], rel=1e-5
    )


def test_model_is_independent_of_input_partitioning(odd_docs, folder):
    first = fit(odd_docs, folder / "first", SMALL_SETTINGS)
    second = fit(odd_docs.repartition(5), folder / "second", SMALL_SETTINGS)
    assert np.isfinite(first.parameters).all() and np.array_equal(
        first.parameters, second.parameters
    )


def test_empty_tables(odd_docs, no_docs, folder):
    model = fit(no_docs, folder, SMALL_SETTINGS)
    scores = score(odd_docs, model).collect()
    assert_unigram_columns(scores, odd_docs, no_docs)
    assert [row.score for row in scores] == pytest.approx(
        [row.n_tokens * math.log10(0.5) for row in scores]
    )
    assert score(no_docs, model).isEmpty()


def test_job_beats_unigram_baseline_on_held_out_documents(spark, larger_sample_dir):
    docs = read_corpus_table(spark, larger_sample_dir, "documents")
    result_df = queries.language_model_scores(spark, larger_sample_dir).cache()
    assert_unigram_columns(result_df.collect(), docs, docs.filter(~in_fold(1, 5)))
    assert (
        result_df.filter("not held_out")
        .agg(F.sum("n_tokens") == F.max("train_tokens"))
        .first()[0]
    )
    gain_per_token = F.sum(col("score") - col("base_score")) / F.sum("n_tokens")
    assert result_df.filter("held_out").agg(gain_per_token).first()[0] > 0.15
