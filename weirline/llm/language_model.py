"""Score whole documents with a GRU language model trained on the corpus itself.

A text is tokenized into words, with A-Z lowercased, followed by an end token. The network predicts a class and
then a token within it. The most frequent words have dedicated tokens. All others are hashed into buckets called
*tail* tokens, which the network reads and predicts like any other token. A tail token's probability is split
among its words according to their training counts, so every word has its own probability.

Training makes one pass over the documents in a few rounds (``waves``). In each round, network replicas train on
bounded shards of the text with truncated backpropagation, and their parameters are averaged by tree aggregation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    inline,
    lit,
    log10,
    log2,
    pmod,
    shiftright,
    size,
    when,
    xxhash64,
)

from weirline.llm.arrays import (
    NON_SPACE,
    expand_counts,
    batch_by_size,
    hash_lowercase_words,
    counts_to_offsets,
    run_starts,
    slices_by_size,
    text_chunks,
)
from weirline.llm.corpus import column_type, document_key, stored
from weirline.llm.gru import END_TOKEN, Network, NetworkShape
from weirline.plans.shapes import cut_lineage
from weirline.sources.folders import Folder, scratch_folder

# The first tail token, also used for unknown words. The other tail tokens follow the dedicated word tokens.
RARE_TOKEN = 1
FIRST_WORD_TOKEN = 2
SMOOTHING = 0.5
# Per-task batch sizes, in tokens, for counting before the shuffle, unpacking and scoring.
COUNT_BATCH_SIZE = 3_000_000
UNPACK_BATCH_SIZE = 250_000
SCORE_BATCH_SIZE = 8_000_000
# Approximate memory overhead of each sequence in a batch, measured in tokens.
LANE_TOKENS = 200
# Maximum number of replicas averaged at one node of the aggregation tree.
FAN_IN = 16
REPLICA_SCHEMA = "replica bigint, weight bigint, parameters binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters."""

    width: int = 16
    network_words: int = 4096
    tail_tokens: int = 4096
    # Number of softmax classes for the dedicated word tokens, and again for the tail tokens.
    classes: int = 32
    waves: int = 4
    replica_tokens: int = 1_000_000
    window: int = 16
    updates: int = 128
    rate: float = 0.02
    seed: int = 0
    # Maximum number of word counts sent to every task. The rest are joined, so this does not affect scores.
    sent_words: int = 2**20

    def __post_init__(self):
        if self.tail_tokens < 1:
            raise ValueError("tail_tokens must be positive")
        if not self.network_words <= min(
            self.sent_words, 2**16 - FIRST_WORD_TOKEN - self.tail_tokens
        ):
            raise ValueError(
                "network_words must fit 16 bits beside tail_tokens and must not exceed sent_words"
            )


@dataclass(frozen=True)
class Vocabulary:
    """Hashes and counts of the most frequent words, by descending count. The top ones have dedicated tokens.

    ``tail_masses`` holds the smoothed counts of all other words, summed per hash bucket. Each bucket with
    nonzero mass is a token. The unknown word is counted in bucket 0.
    """

    words: np.ndarray
    counts: np.ndarray
    network_words: int
    tail_masses: np.ndarray

    def tokens(
        self, words: np.ndarray, ranks: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Encode texts as token IDs from their word hashes and ranks. Rank -1 marks an out-of-vocabulary word."""
        bucket_tokens = (
            FIRST_WORD_TOKEN
            + self.network_words
            + np.cumsum(self.tail_masses[1:] > 0)
            - 1
        )
        tail = np.append(RARE_TOKEN, bucket_tokens)[words % len(self.tail_masses)]
        tokens = np.where(
            (ranks >= 0) & (ranks < self.network_words), ranks + FIRST_WORD_TOKEN, tail
        )
        return np.insert(tokens.astype("<u2"), np.cumsum(word_counts), END_TOKEN)

    def tail_frequencies(self) -> np.ndarray:
        """Return the total smoothed count of each tail token."""
        return self.tail_masses[self.tail_masses > 0]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds the ``count`` of every ``word`` hash in the training corpus."""

    counts: DataFrame
    vocabulary: Vocabulary
    shape: NetworkShape
    parameters: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashed = (
        hash_lowercase_words(chunk["text"], NON_SPACE)[0]
        for chunk in text_chunks(batches)
    )
    for parts in batch_by_size(hashed, len, COUNT_BATCH_SIZE):
        words = np.concatenate(parts)
        words.sort()
        starts = run_starts(words)
        yield pa.record_batch(
            {"word": words[starts], "count": np.diff(starts, append=len(words))}
        )


def _tail_masses(counts: DataFrame, top_words: pa.Table, n_buckets: int) -> np.ndarray:
    """Sum smoothed word counts per hash bucket, excluding ``top_words``, which have dedicated tokens."""
    bucket = pmod("word", lit(n_buckets)).alias("remainder")
    sums = (
        counts.groupBy(bucket)
        .agg(F.sum(col("count") + SMOOTHING).alias("mass"))
        .toArrow()
    )
    masses = np.zeros(n_buckets)
    masses[sums["remainder"].to_numpy()] = sums["mass"].to_numpy()
    masses[0] += SMOOTHING
    return masses - np.bincount(
        top_words["word"].to_numpy() % n_buckets,
        top_words["count"].to_numpy() + SMOOTHING,
        n_buckets,
    )


def _build_vocabulary(counts: DataFrame, settings: TrainingConfig) -> Vocabulary:
    """Select the top ``network_words`` words, plus as many more as a count histogram shows fit in ``sent_words``."""
    count_bin = floor(4 * log2("count"))
    histogram = counts.groupBy(count_bin).agg(F.min("count"), count("*")).collect()
    min_count, total = None, 0
    for _, bin_min, bin_size in sorted(histogram, reverse=True):
        if total + bin_size > settings.sent_words:
            break
        min_count, total = bin_min, total + bin_size
    if total > settings.network_words:
        frequent = counts.where(col("count") >= min_count)
    else:
        frequent = counts.orderBy(desc("count"), "word").limit(settings.network_words)
    table = frequent.toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    top_words = table.slice(0, settings.network_words)
    masses = _tail_masses(counts, top_words, settings.tail_tokens)
    return Vocabulary(
        table["word"].to_numpy(), table["count"].to_numpy(), len(top_words), masses
    )


def _class_bounds(
    top_counts: np.ndarray, tail: np.ndarray, n_classes: int
) -> tuple[int, ...]:
    """Return class bounds: ``END_TOKEN``, ``RARE_TOKEN``, then word and tail classes balanced by summed sqrt(count)."""
    bounds = [END_TOKEN, RARE_TOKEN]
    offset = FIRST_WORD_TOKEN
    for mass in np.sqrt(top_counts), np.sqrt(tail[1:]):
        token_classes = (
            (np.cumsum(mass) - mass) * n_classes / max(mass.sum(), 1)
        ).astype(int)
        bounds += (offset + run_starts(token_classes)).tolist()
        offset += len(mass)
    return (*bounds, offset)


def _pack_tokens(tokens: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack the tokens of each text into one binary value."""
    offsets = (counts_to_offsets(lengths) * tokens.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(tokens)]
    )


def _encode_texts(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    index = pd.Index(vocabulary.words)
    for chunk in text_chunks(batches):
        words, counts = hash_lowercase_words(chunk["text"], NON_SPACE)
        tokens = vocabulary.tokens(words, index.get_indexer(words), counts)
        yield pa.record_batch(
            {"draw": chunk["draw"], "tokens": _pack_tokens(tokens, counts + 1)}
        )


def _train_replica(
    batches: Iterator[pa.RecordBatch],
    shape: NetworkShape,
    parameters: np.ndarray,
    settings: TrainingConfig,
    rate: float,
) -> Iterator[pa.RecordBatch]:
    if nonempty_batches := list(filter(len, batches)):
        shard = pa.concat_batches(nonempty_batches).sort_by("draw")
        tokens = np.frombuffer(b"".join(shard["tokens"].to_pylist()), "<u2")
        network = Network(shape, parameters.copy())
        network.train(tokens, settings.window, settings.updates, rate)
        serialized = network.flat.tobytes()
        yield pa.record_batch(
            {
                "replica": shard["replica"][:1],
                "weight": [len(tokens)],
                "parameters": [serialized],
            }
        )


def _average_replicas(replicas: pa.Table) -> pa.Table:
    replica_ids, weights, vectors = replicas.sort_by("replica").to_pydict().values()
    mean = np.average(
        [np.frombuffer(vector, np.float32) for vector in vectors],
        axis=0,
        weights=weights,
    )
    parameters = mean.astype(np.float32).tobytes()
    return pa.table(
        {
            "replica": [replica_ids[0] // FAN_IN],
            "weight": [sum(weights)],
            "parameters": [parameters],
        }
    )


def _train(
    encoded: DataFrame, n_tokens: int, network: Network, settings: TrainingConfig
) -> np.ndarray:
    """Train and return the parameters. A text's ``draw`` sets its round and replica, regardless of partitioning."""
    replicas = max(1, math.ceil(n_tokens / settings.waves / settings.replica_tokens))
    replica_id = pmod(shiftright("draw", 16), lit(replicas))
    for round_id in range(settings.waves):
        texts = encoded.where(pmod("draw", lit(settings.waves)) == round_id).withColumn(
            "replica", replica_id
        )
        shards = texts.repartitionById(replicas, col("replica").cast("int"))
        rate = settings.rate * (1 - round_id / settings.waves)
        train_fn = partial(
            _train_replica,
            shape=network.shape,
            parameters=network.flat,
            settings=settings,
            rate=rate,
        )
        trained = shards.mapInArrow(train_fn, REPLICA_SCHEMA)
        n_remaining = replicas
        while n_remaining > FAN_IN:
            trained = trained.groupBy(floor(col("replica") / FAN_IN)).applyInArrow(
                _average_replicas, REPLICA_SCHEMA
            )
            n_remaining = math.ceil(n_remaining / FAN_IN)
        if len(collected := trained.toArrow()):
            network = Network(
                network.shape,
                np.frombuffer(
                    _average_replicas(collected)["parameters"][0].as_py(), np.float32
                ),
            )
    return network.flat


def fit(
    docs: DataFrame, folder: Folder, settings: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count words and train on all of ``docs``, including duplicate rows. The counts are stored in ``folder``.

    With no documents, the model assigns equal probability to the end token and an unknown word.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word bigint, count bigint"
    )
    counts = stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        folder / "counts",
    )
    n_words, distinct_words = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    n_texts = docs.count()
    vocabulary = _build_vocabulary(counts, settings)

    top_counts = vocabulary.counts[: vocabulary.network_words]
    tail = vocabulary.tail_frequencies()
    shape = NetworkShape(
        settings.width, _class_bounds(top_counts, tail, settings.classes)
    )
    frequencies = np.concatenate(
        ([n_texts + SMOOTHING, tail[0]], top_counts + SMOOTHING, tail[1:])
    )
    with scratch_folder(docs.sparkSession, "tokens") as scratch:
        keyed = docs.select(
            xxhash64(lit(settings.seed), "doc_id", "text").alias("draw"), "text"
        )
        encoded = keyed.mapInArrow(
            partial(_encode_texts, vocabulary=vocabulary), "draw bigint, tokens binary"
        )
        untrained = Network.from_frequencies(shape, frequencies, settings.seed)
        parameters = _train(
            stored(encoded, scratch / "tokens"), n_words + n_texts, untrained, settings
        )
    distinct_tokens = distinct_words + (n_texts > 0)
    return LanguageModel(
        counts,
        vocabulary,
        shape,
        parameters,
        n_texts,
        n_words + n_texts,
        distinct_tokens,
    )


def _prepare_scoring_inputs(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Yield each text's tokens, in-vocabulary gain sums, and out-of-vocabulary (OOV) words with their positions."""
    index = pd.Index(vocabulary.words)
    log_counts = np.append(np.log10(vocabulary.counts / SMOOTHING + 1), 0)
    for chunk in text_chunks(batches):
        words, counts = hash_lowercase_words(chunk["text"], NON_SPACE)
        ranks, (doc_indices, positions) = index.get_indexer(words), expand_counts(
            counts
        )
        gains = log_counts[ranks]
        oov_indices = np.flatnonzero(ranks < 0)
        offsets = np.searchsorted(oov_indices, counts_to_offsets(counts)).astype(
            np.int32
        )
        columns = {
            "doc": chunk["doc"].take(np.arange(len(chunk))),
            "n_tokens": counts + 1,
            "gain": np.bincount(doc_indices, gains, len(chunk)).astype(float),
            "tail_gain": np.bincount(
                doc_indices, gains * (ranks >= vocabulary.network_words), len(chunk)
            ).astype(float),
            "unlisted": pa.ListArray.from_arrays(offsets, words[oov_indices]),
            "places": pa.ListArray.from_arrays(
                offsets, positions[oov_indices].astype(np.int32)
            ),
            "tokens": _pack_tokens(vocabulary.tokens(words, ranks, counts), counts + 1),
        }
        yield pa.record_batch(columns)


def _score_with_network(
    batches: Iterator[pa.RecordBatch],
    shape: NetworkShape,
    parameters: np.ndarray,
    network_words: int,
    tail: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Compute ``network_score`` from ``tokens`` and the ``unknown`` word positions. It excludes the tail gains."""
    network = Network(shape, parameters)
    log_shares = np.log10(
        np.concatenate(
            ([1, SMOOTHING / tail[0]], np.ones(network_words), SMOOTHING / tail[1:])
        )
    )

    def unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
        tokens = np.frombuffer(bytearray().join(batch["tokens"].to_pylist()), "<u2")
        starts = counts_to_offsets(batch["n_tokens"].to_numpy())[:-1]
        unknown = batch["unknown"]
        positions = (
            np.repeat(starts, unknown.value_lengths().fill_null(0).to_numpy())
            + unknown.flatten().to_numpy()
        )
        tokens[positions] = RARE_TOKEN
        passthrough = batch.drop_columns(["tokens", "unknown"]).take(
            np.arange(len(batch))
        )
        return tokens, np.add.reduceat(log_shares[tokens], starts), passthrough

    chunks = (
        batch[part]
        for batch in batches
        for part in slices_by_size(batch["n_tokens"].to_numpy(), UNPACK_BATCH_SIZE)
    )
    for parts in batch_by_size(
        map(unpack, chunks),
        lambda part: len(part[0]) + LANE_TOKENS * len(part[1]),
        SCORE_BATCH_SIZE,
    ):
        tokens, log_share_sums, passthrough = zip(*parts)
        batch = pa.concat_batches(passthrough)
        log_p = network.log_likelihoods(
            np.concatenate(tokens), batch["n_tokens"].to_numpy()
        )
        yield batch.append_column(
            "network_score",
            pa.array(log_p / math.log(10) + np.concatenate(log_share_sums)),
        )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text; a null or empty text is just the end token. ``score``
    comes from the model. ``base_score`` comes from a unigram baseline with additive smoothing of 0.5.
    """
    # A word's *gain* is the log10 ratio of its smoothed count to that of an unknown word.
    keyed = docs.select(document_key(), "text")
    base_schema = f"doc {column_type(keyed, 'doc')}, n_tokens bigint, gain double, tail_gain double"
    prepare_fn = partial(_prepare_scoring_inputs, vocabulary=model.vocabulary)
    prepared = cut_lineage(
        keyed.mapInArrow(
            prepare_fn,
            f"{base_schema}, unlisted array<bigint>, places array<int>, tokens binary",
        )
    )

    # Only the join can tell which out-of-vocabulary words were seen in training, so the network runs after it.
    oov_words = prepared.select("doc", "unlisted", "places").dropDuplicates(["doc"])
    oov_stats = (
        oov_words.select(
            "doc", inline(arrays_zip("unlisted", "places")).alias("word", "place")
        )
        .join(model.counts, "word", "left")
        .groupBy("doc")
        .agg(
            count("count").alias("n_joined"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("joined_gain"),
            collect_list(when(col("count").isNull(), col("place"))).alias("unknown"),
        )
    )
    df = prepared.join(oov_stats, "doc", "left").fillna(0, ["n_joined", "joined_gain"])
    gains = (
        (col(name) + col("joined_gain")).alias(name) for name in ("gain", "tail_gain")
    )
    n_known = (
        col("n_tokens") - size("unlisted") + col("n_joined") - int(model.texts == 0)
    )
    df = df.select(
        "doc", "n_tokens", *gains, n_known.alias("n_known"), "tokens", "unknown"
    )
    network_words = model.vocabulary.network_words
    tail = model.vocabulary.tail_frequencies()
    score_fn = partial(
        _score_with_network,
        shape=model.shape,
        parameters=model.parameters,
        network_words=network_words,
        tail=tail,
    )
    unknown_log_p = math.log10(
        SMOOTHING / (model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    )
    end_gain = math.log10(model.texts / SMOOTHING + 1)
    return df.mapInArrow(
        score_fn, f"{base_schema}, n_known bigint, network_score double"
    ).select(
        "doc.doc_id",
        "n_tokens",
        "n_known",
        (col("n_tokens") * unknown_log_p + col("gain") + end_gain).alias("base_score"),
        (col("network_score") + col("tail_gain")).alias("score"),
    )
