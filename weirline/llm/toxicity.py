"""Toxicity classification using a factorization machine (Rendle, 2010) over hashed terms.

Each term has a weight and a small vector of latent factors. A text's log odds are the sum of its term weights
plus the pairwise dot products of their factors, computed in linear time. The model can therefore score an insult
and a group name as non-toxic individually but toxic together, even if that pair is not in the training data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from weirline.llm.arrays import ALPHANUMERIC, TextBuffer, counts_to_offsets
from weirline.llm.classifiers import (
    MAX_SAMPLE_ROWS,
    MAX_SAMPLE_TERMS,
    Classifier,
    Indicators,
    draw_sample,
    sigmoid,
    with_scores,
)
from weirline.llm.corpus import pack_row, unpack_row

THRESHOLD = 0.3
# Word prefixes of these byte lengths are also terms, so inflected forms share parameters.
STEM_BYTES = (4, 5)
# Class prior: the assumed number of clean texts per toxic text before any labels are seen.
PRIOR_CLEAN_TEXTS = 9


def words_and_stems(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hashes of words (ASCII-lowercased, without punctuation) and stems of longer words."""
    texts = TextBuffer(pc.ascii_lower(column))
    words = texts.spans(ALPHANUMERIC)
    row_indices = [words.owners()]
    terms = [texts.hashes(words.starts, words.ends)]
    for length in STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > length)
        row_indices.append(row_indices[0][long_words])
        terms.append(
            ~texts.hashes(words.starts[long_words], words.starts[long_words] + length)
        )
    return np.concatenate(row_indices), np.concatenate(terms).view(np.int64)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a factorization machine with logistic loss.

    Training uses forward feature selection. Terms whose score statistic on the residuals exceeds ``evidence`` are
    added ``new_terms`` at a time, refitting after each round, until none remain. Both terms of a pair are also added
    if its statistic exceeds ``evidence`` plus twice the log of the number of pairs, roughly the maximum expected by
    chance. Other terms get no parameters, since their accumulated noise would mask a few toxic words in a long text.
    """

    factors: int = 4
    new_terms: int = 400
    evidence: float = 3.0
    steps: int = 300
    rate: float = 0.2
    weight_penalty: float = 0.5
    factor_penalty: float = 4.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A factorization machine. ``parameters`` has one column per term: its weight in row 0, then its factors."""

    bias: float
    parameters: np.ndarray

    def log_odds(self, rows: Indicators) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the log odds and the per-factor sums for each row."""
        weights = self.parameters[0]
        factors = self.parameters[1:]
        factor_sums = [rows.row_sums(factor) for factor in factors]
        linear_part = rows.row_sums(weights - 0.5 * (factors**2).sum(axis=0))
        return (
            self.bias + linear_part + 0.5 * sum(total**2 for total in factor_sums),
            factor_sums,
        )

    def slopes(self, rows: Indicators, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the gradients of the summed logistic loss with respect to the bias and the parameters."""
        log_odds, factor_sums = self.log_odds(rows)
        errors = sigmoid(log_odds) - labels
        gradients = np.array(
            [rows.column_sums(errors * total) for total in (1, *factor_sums)]
        )
        gradients[1:] -= self.parameters[1:] * gradients[0]
        return errors.sum(), gradients

    def __call__(self, rows: Indicators) -> np.ndarray:
        return sigmoid(self.log_odds(rows)[0])


def _optimize_with_adam(
    model: FactorizationMachine,
    rows: Indicators,
    labels: np.ndarray,
    training: TrainingConfig,
) -> FactorizationMachine:
    """Run full-batch Adam with learning rate decay and L2 penalties, scaled per weight by its clean-to-toxic ratio."""
    penalties = (
        training.weight_penalty
        * (rows.column_sums(1 - labels) + 0.5)
        / (rows.column_sums(labels) + 0.5)
    )
    flat_params = np.append(model.parameters, model.bias)
    first_moment, second_moment = np.zeros((2, len(flat_params)))
    for step in range(training.steps):
        bias_gradient, param_gradients = model.slopes(rows, labels)
        param_gradients[0] += penalties * model.parameters[0]
        param_gradients[1:] += training.factor_penalty * model.parameters[1:]
        gradient = np.append(param_gradients, bias_gradient)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        flat_params = flat_params - training.rate * (
            1 - step / training.steps
        ) * first_moment / (np.sqrt(second_moment) + 1e-8)
        model = FactorizationMachine(
            flat_params[-1], flat_params[:-1].reshape(param_gradients.shape)
        )
    return model


def pair_evidence(
    rows: Indicators, errors: np.ndarray, variances: np.ndarray, least: float
) -> np.ndarray:
    """Return each feature's highest pairwise score statistic, or 0 if none exceeds ``least``.

    A pair's statistic is the minimum of its co-occurrence statistic (texts with both terms) and its interaction
    statistic (what the main effects leave unexplained). A word thus gains nothing by co-occurring with a toxic one.
    """
    # A pair occurs in a subset of each term's texts, so prune terms for which no subset can reach ``least``.
    is_candidate = np.zeros(rows.width, bool)
    for clipped_errors in np.maximum(errors, 0), np.minimum(errors, 0):
        squared = rows.column_sums(clipped_errors) ** 2
        standardized = rows.column_sums(clipped_errors**2 / (variances + 1e-12))
        is_candidate |= squared * standardized > least * (squared + standardized)
    candidates = np.flatnonzero(is_candidate)
    features = rows.only(candidates)
    best_scores = np.zeros(len(candidates))
    row_indices = np.repeat(np.arange(len(errors)), features.sizes())
    columns = np.sort(row_indices << 32 | features.columns) & 0xFFFFFFFF
    by_column = np.argsort(columns, kind="stable")
    column_offsets = counts_to_offsets(np.bincount(columns))
    row_stats = np.array([errors, variances])
    term_sums = np.array([features.column_sums(stat) for stat in row_stats])
    totals = row_stats.sum(axis=1, keepdims=True)

    for term in range(features.width):
        entries = by_column[column_offsets[term] : column_offsets[term + 1]]
        term_rows = row_indices[entries]
        sizes = features.bounds[term_rows + 1] - entries - 1
        starts = counts_to_offsets(sizes)
        later_columns = columns[
            np.repeat(entries + 1 - starts[:-1], sizes) + np.arange(starts[-1])
        ]
        pair_sums = np.array(
            [
                Indicators(starts, later_columns, features.width).column_sums(
                    stat[term_rows]
                )
                for stat in row_stats
            ]
        )
        cooccurrence_scores = pair_sums[0] ** 2 / (pair_sums[1] + 1)
        paired_terms = np.flatnonzero(cooccurrence_scores > least)
        pair_sums = pair_sums[:, paired_terms]
        left_sums = term_sums[:, [term]]
        right_sums = term_sums[:, paired_terms]
        contingency = np.array(
            [
                pair_sums,
                left_sums - pair_sums,
                right_sums - pair_sums,
                totals - left_sums - right_sums + pair_sums,
            ]
        )
        contrast = np.array([1, -1, -1, 1]) @ (
            contingency[:, 0] / (contingency[:, 1] + 1)
        )
        pair_scores = np.minimum(
            cooccurrence_scores[paired_terms],
            contrast**2 / (1 / (contingency[:, 1] + 1)).sum(axis=0),
        )
        best_scores[paired_terms] = np.maximum(best_scores[paired_terms], pair_scores)
        best_scores[term] = pair_scores.max(initial=best_scores[term])
    scores = np.zeros(rows.width)
    scores[candidates] = best_scores * (best_scores > least)
    return scores


def _select_top_features(
    scores: np.ndarray, selected: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Return the indices of the top-scoring unselected features above the ``training.evidence`` threshold."""
    scores[selected] = 0
    return np.argsort(-scores, kind="stable")[
        : min(training.new_terms, (scores > training.evidence).sum())
    ]


def fit_factorization_machine(
    rows: Indicators, labels: np.ndarray, training: TrainingConfig = TrainingConfig()
) -> tuple[np.ndarray, FactorizationMachine]:
    """Run forward feature selection and return the sorted feature indices and the model fitted on them."""
    rng = np.random.default_rng(training.seed)
    selected = np.zeros(0, np.int64)
    prior = np.log(
        (labels.sum() + 1) / (len(labels) - labels.sum() + PRIOR_CLEAN_TEXTS)
    )
    model = FactorizationMachine(prior, np.zeros((1 + training.factors, 0)))
    features = rows.only(selected)
    pair_threshold = training.evidence + 2 * np.log(
        max(rows.width * (rows.width - 1) / 2, 1)
    )
    while True:
        probabilities = model(features)
        errors = probabilities - labels
        variances = probabilities * (1 - probabilities)
        new_indices = _select_top_features(
            rows.column_sums(errors) ** 2 / (rows.column_sums(variances) + 1),
            selected,
            training,
        )
        if training.factors:
            pair_scores = pair_evidence(rows, errors, variances, pair_threshold)
            new_indices = np.append(
                new_indices,
                _select_top_features(
                    pair_scores, np.append(selected, new_indices), training
                ),
            )
        if not len(new_indices):
            return selected, model
        expanded_params = np.hstack(
            (
                model.parameters,
                rng.normal(0, 0.05, (1 + training.factors, len(new_indices))),
            )
        )
        selected, order = np.unique(np.append(selected, new_indices), return_index=True)
        features = rows.only(selected)
        model = _optimize_with_adam(
            FactorizationMachine(model.bias, expanded_params[:, order]),
            features,
            labels,
            training,
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
    max_rows: int = MAX_SAMPLE_ROWS,
    max_terms: int = MAX_SAMPLE_TERMS,
) -> Classifier:
    """Train a classifier on a 0/1 column of ``labels``, sampling at most ``max_rows`` labels and ``max_terms`` terms.

    Apply the result with ``classifiers.with_scores`` or ``drop_toxic``. If there are no toxic labels, no text
    scores above 0.1, so nothing is dropped.
    """
    terms, rows, targets = draw_sample(
        docs, labels, label, words_and_stems, max_rows, max_terms
    )
    selected, model = fit_factorization_machine(rows, targets, training)
    return Classifier(words_and_stems, terms[selected], model)


def drop_toxic(
    docs: DataFrame, classifier: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    return unpack_row(
        with_scores(pack_row(docs, col("text")), classifier).filter(
            col("score") < threshold
        )
    )
