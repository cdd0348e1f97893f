"""Shared text classifier utilities: bounded training samples and shuffle-free document scoring.

A text is represented as a set of *terms*, which are 64-bit hashes. The vocabulary holds only terms that recur in
the sample, so an unseen word is never mapped to another word's weight.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    size,
    xxhash64,
)

from weirline.llm.arrays import counts_to_offsets, run_starts, text_chunks
from weirline.plans.shapes import cut_lineage

MAX_SAMPLE_ROWS = 10_000
MAX_SAMPLE_TERMS = 5_000_000
MIN_DOC_FREQUENCY = 2

# Maps texts to parallel arrays of text indices and terms. Output may be unordered and contain duplicates.
TermReader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class Indicators(NamedTuple):
    """A sparse binary matrix in CSR format: row ``i`` has ones at ``columns[bounds[i]:bounds[i + 1]]``."""

    bounds: np.ndarray
    columns: np.ndarray
    width: int

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def only(self, columns: np.ndarray) -> "Indicators":
        """Select the given distinct columns and reindex them in that order."""
        new_indices = pd.Index(columns).get_indexer(self.columns)
        selected = np.flatnonzero(new_indices >= 0)
        return Indicators(
            np.searchsorted(selected, self.bounds), new_indices[selected], len(columns)
        )

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row, given one weight per column."""
        nonempty_rows = np.flatnonzero(self.sizes())
        sums = np.zeros(len(self.bounds) - 1)
        sums[nonempty_rows] = np.add.reduceat(
            weights[self.columns], self.bounds[nonempty_rows]
        )
        return sums

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column, given one weight per row."""
        return np.bincount(
            self.columns, np.repeat(weights, self.sizes()), self.width
        ).astype(float, copy=False)


class TrainingSample(NamedTuple):
    """Labelled texts as a binary document-term matrix whose columns correspond to ``terms``."""

    terms: np.ndarray
    rows: Indicators
    labels: np.ndarray


@dataclass(frozen=True)
class Classifier:
    """A trained classifier. ``predict`` maps an indicator matrix over ``terms`` to probabilities of label 1."""

    read_terms: TermReader
    terms: np.ndarray
    predict: Callable[[Indicators], np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _extract_term_lists(
    batches: Iterator[pa.RecordBatch], read_terms: TermReader
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        doc_indices, terms = read_terms(chunk["text"])
        offsets = counts_to_offsets(
            np.bincount(doc_indices, minlength=len(chunk))
        ).astype(np.int32)
        term_lists = pa.ListArray.from_arrays(
            offsets, terms[np.argsort(doc_indices, kind="stable")]
        )
        yield chunk.drop_columns("text").append_column("terms", term_lists)


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    read_terms: TermReader,
    max_rows: int,
    max_terms: int,
) -> TrainingSample:
    """Collect a sample of whole labelled texts in id hash order, up to ``max_rows`` labels and ``max_terms`` terms.

    Labels other than 0 and 1, and labels of unknown documents, are ignored. Rows are deduplicated.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).where(col("label").isin(0, 1))
    valid_labels = (
        valid_labels.distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
    )
    sampled = docs.select("doc_id", "text").join(
        broadcast(valid_labels.orderBy("draw", "label").limit(max_rows)), "doc_id"
    )
    texts = sampled.select(
        "draw", "label", xxhash64("text").alias("text_hash"), "text"
    ).distinct()
    schema = "draw bigint, label int, text_hash bigint, terms array<bigint>"
    tokenized = texts.mapInArrow(
        partial(_extract_term_lists, read_terms=read_terms), schema
    )
    tokenized = cut_lineage(tokenized.withColumn("terms", array_distinct("terms")))

    sizes = (
        tokenized.groupBy("draw")
        .agg(F.sum(size("terms") + 1).alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    overflow_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_terms
    ]
    table = (
        tokenized.where(col("draw") < int(overflow_keys[0]))
        if len(overflow_keys)
        else tokenized
    ).toArrow()
    table = table.sort_by(
        [(name, "ascending") for name in ("draw", "label", "text_hash")]
    )

    term_lists = table["terms"].combine_chunks()
    flat_terms = term_lists.flatten().to_numpy()
    terms, doc_freqs = np.unique(flat_terms, return_counts=True)
    matrix = Indicators(
        counts_to_offsets(term_lists.value_lengths().to_numpy()), flat_terms, len(terms)
    )
    vocabulary = terms[doc_freqs >= MIN_DOC_FREQUENCY]
    return TrainingSample(
        vocabulary, matrix.only(vocabulary), table["label"].to_numpy()
    )


def with_scores(
    docs: DataFrame, classifier: Classifier, output_col: str = "score"
) -> DataFrame:
    """Add the probability of label 1, computed only from each document's full text.

    Texts with no known terms, including null and empty ones, are also scored. No shuffle is required.
    """

    @arrow_udf("double")
    def predict_proba(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = pd.Index(classifier.terms)
        for texts in text_batches:
            scores = [np.zeros(0)]
            for chunk in text_chunks([pa.record_batch({"text": texts})]):
                doc_indices, terms = classifier.read_terms(chunk["text"])
                # Unknown terms have column index -1, so their packed (row, column) value is -1 and sorts first.
                cells = np.sort(doc_indices << 32 | vocabulary.get_indexer(terms))
                cells = cells[cells.searchsorted(0) :]
                cells = cells[run_starts(cells)]
                offsets = cells.searchsorted(np.arange(len(chunk) + 1) << 32)
                scores.append(
                    classifier.predict(
                        Indicators(offsets, cells & 0xFFFFFFFF, len(vocabulary))
                    )
                )
            yield pa.array(np.concatenate(scores))

    return docs.withColumn(output_col, predict_proba("text"))
