"""NBSVM quality classifier: a support vector machine over naive Bayes features (Wang and Manning, 2012).

Each n-gram indicator is scaled by its log-count ratio between the two classes, and each row is L2-normalized.
A linear hinge-loss model is fitted to these features by dual coordinate descent (Hsieh et al., 2008). A sigmoid
fitted to cross-validated margins (Platt, 1999) converts margins to probabilities.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weirline.llm.arrays import ALPHANUMERIC, PUNCTUATION, TextBuffer, mix64
from weirline.llm.classifiers import (
    MAX_SAMPLE_ROWS,
    MAX_SAMPLE_TERMS,
    Classifier,
    Indicators,
    draw_sample,
    sigmoid,
)

FOLDS = 3
MAX_EPOCHS = 30
TOLERANCE = 0.05
MAX_REPEAT_LENGTH = 5


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Extract unigram, bigram and repetition features. A token is a case-sensitive word or a run of punctuation.

    A repetition feature encodes only how many times a token repeats in a row, so it generalizes to unseen words.
    """
    texts = TextBuffer(column)
    words = texts.spans(ALPHANUMERIC)
    punctuation = texts.spans(PUNCTUATION)
    starts, ends = (
        np.sort(np.concatenate(bounds), kind="stable")
        for bounds in zip(words[:2], punctuation[:2])
    )
    tokens = texts.hashes(starts, ends)
    text_ids = np.repeat(np.arange(len(texts)), words.counts + punctuation.counts)
    same_text = text_ids[1:] == text_ids[:-1]
    bigrams = (mix64(tokens[:-1]) + tokens[1:])[same_text]
    run_starts = np.flatnonzero(
        np.concatenate(([True], ~same_text | (tokens[1:] != tokens[:-1])))
    )
    run_lengths = np.minimum(np.diff(run_starts, append=len(tokens)), MAX_REPEAT_LENGTH)
    terms = np.concatenate(
        (tokens.view(np.int64), bigrams.view(np.int64), run_lengths[run_lengths > 1])
    )
    return (
        np.concatenate(
            (text_ids, text_ids[1:][same_text], text_ids[run_starts[run_lengths > 1]])
        ),
        terms,
    )


@dataclass(frozen=True)
class NbSvmModel:
    """A fitted NBSVM: squared log-count ratios, linear weights and bias, and Platt scaling parameters."""

    squared_ratios: np.ndarray
    scaled_weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, rows: Indicators) -> np.ndarray:
        return (
            rows.row_sums(self.scaled_weights) / _row_norms(rows, self.squared_ratios)
            + self.bias
        )

    def __call__(self, rows: Indicators) -> np.ndarray:
        return sigmoid(self.slope * self.margins(rows) + self.shift)


def _row_norms(rows: Indicators, squared_ratios: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(rows.row_sums(squared_ratios), 1e-12))


def log_count_ratios(rows: Indicators, signs: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed log-count ratio between positive (sign 1) and negative (sign -1) rows."""
    positive, negative = (1 + rows.column_sums(signs == sign) for sign in (1, -1))
    return np.log(positive / positive.sum()) - np.log(negative / negative.sum())


def fit_nbsvm(rows: Indicators, signs: np.ndarray, cost: float) -> NbSvmModel:
    """Minimize half the squared weight norm plus ``cost`` times the hinge loss. Rows with sign 0 are excluded.

    Each step solves for the dual variable of one row. Weights are stored premultiplied by the log-count ratios,
    and the bias is the weight of a constant feature.
    """
    squared_ratios = log_count_ratios(rows, signs) ** 2
    norms = _row_norms(rows, squared_ratios)
    columns_by_row = np.split(rows.columns, rows.bounds[1:-1])
    hessian_diag = rows.row_sums(squared_ratios) / norms**2 + 1
    weights = np.zeros(rows.width)
    bias = 0.0
    duals = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        gradients = signs * (rows.row_sums(weights) / norms + bias) - 1
        is_active = (signs != 0) & np.where(gradients < 0, duals < cost, duals > 0)
        if np.abs(gradients[is_active]).max(initial=0) < TOLERANCE:
            break
        for row in rng.permutation(np.flatnonzero(is_active)):
            columns = columns_by_row[row]
            gradient = signs[row] * (weights[columns].sum() / norms[row] + bias) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[columns] += (
                    step * signs[row] / norms[row] * squared_ratios[columns]
                )
                bias += step * signs[row]
    return NbSvmModel(squared_ratios, weights, bias)


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and shift to smoothed labels using Newton's method."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    inputs = np.stack((margins, np.ones(len(margins))))
    params = np.zeros(2)
    ridge = 0.01
    for _ in range(30):
        probabilities = sigmoid(params @ inputs)
        hessian = (
            inputs * probabilities * (1 - probabilities)
        ) @ inputs.T + ridge * np.eye(2)
        params -= np.linalg.solve(
            hessian, inputs @ (probabilities - targets) + ridge * params
        )
    return params


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 10.0,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_terms: int = MAX_SAMPLE_TERMS,
) -> Classifier:
    """Train on a 0/1 column of ``labels``, sampling at most ``max_rows`` labels and ``max_terms`` n-grams.

    Apply the result with ``classifiers.with_scores``. With no labels every score is 0.5, and with labels
    from only one class every score is biased toward that class.
    """
    terms, rows, targets = draw_sample(
        docs, labels, label_col, ngrams, max_rows, max_terms
    )
    signs = 2.0 * targets - 1
    folds = np.arange(len(targets)) % FOLDS
    out_of_fold_margins = np.zeros(len(targets))
    for held_out in (folds == fold for fold in range(FOLDS)):
        out_of_fold_margins[held_out] = fit_nbsvm(
            rows, signs * ~held_out, cost
        ).margins(rows)[held_out]
    slope, shift = _fit_sigmoid(out_of_fold_margins, targets)
    model = fit_nbsvm(rows, signs, cost)
    # With too few labels the calibration slope can be negative, which would reverse the ranking.
    return Classifier(
        ngrams, terms, replace(model, slope=slope, shift=shift) if slope > 0 else model
    )
