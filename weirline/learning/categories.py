"""Predict a message's category from its words with multinomial naive Bayes.

The model is stored as DataFrames, trained with aggregations and applied with joins, so neither the vocabulary nor
the long tail of categories has to fit on one machine. The vocabulary is not pruned.

A common word occurs in nearly all categories, so scoring each message against each of them would be quadratic.
The few top (*leading*) categories are scored from one short vector per word. The rest are bucketed by frequency into
*tiers*, and a tier is searched only for the messages where an upper bound on its scores does not rule it out.

That search runs in *tiles*: a block of messages is cogrouped with a shard of the tier's categories, both of bounded
size, and the task emits only each message's best category. Message-category pairs are never materialized as rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    log,
    log1p,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from weirline.learning.features import wording_id, words
from weirline.plans.joins import broadcast_if_small, join_salted, join_summaries
from weirline.plans.shapes import cut_lineage, union_optional
from weirline.session import get_shuffle_partitions

SMOOTHING = 0.1
# Number of categories scored for every message. Does not affect predictions.
TOP_CATEGORY_COUNT = 96
# Approximate number of words per tile on each side (messages and categories). Does not affect predictions.
TILE_WORDS = 200_000
# Bounds and scores are summed in different orders, and may differ by rounding.
ROUNDING_TOLERANCE = 1e-6
SCORE_DIGITS = 9


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes model. A category's score is its prior, plus ``log_unseen`` and the gain for each known word."""

    leading: list[Row]
    """The top categories, in descending order of frequency."""
    tiers: list[Row]
    """Maximum ``log_prior`` and ``log_unseen`` per ``tier`` of tail categories. Frequency doubles with each tier."""
    word_vectors: DataFrame
    """Each word's count (``uses``), ``gains`` for the top categories, and maximum score contribution per tier."""
    other_evidence: DataFrame
    """The tier and score terms for each observed pair of word and tail category."""

    def predict(self, messages: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
        """Add ``predicted_category``: the highest-scoring category that shares a word with the message.

        Falls back to the most frequent category. Messages with the same word set (``wording``) are scored once.
        """
        if not self.leading:
            return messages.withColumn("predicted_category", lit(None).cast("string"))
        tokenized = cut_lineage(
            messages.withColumn("words", words("message")).withColumn(
                "wording", wording_id()
            )
        )
        wordings = cut_lineage(tokenized.groupBy("wording", "words").count())
        scored = cut_lineage(
            wordings.join(self._score_leading(wordings), "wording", "left")
        )
        tail_scores = self._score_others(scored, tile_words) if self.tiers else None
        candidates = union_optional(
            scored.select("wording", "count", "best"), tail_scores
        )
        prediction = coalesce(
            F.max("best")["category"], lit(self.leading[0].category)
        ).alias("predicted_category")
        predicted = cut_lineage(
            candidates.groupBy("wording").agg(F.max("count").alias("count"), prediction)
        )
        return join_summaries(tokenized, predicted, ["wording"], "count").select(
            *messages.columns, "predicted_category"
        )

    def _score_leading(self, wordings: DataFrame) -> DataFrame:
        """Return each wording's known-word count (``length``), ``best`` top category and per-tier upper ``bounds``."""
        tokens = wordings.select("wording", explode("words").alias("word"))
        bounds = (
            F.sum(col("most_added")[i]) + tier.log_prior
            for i, tier in enumerate(self.tiers)
        )
        sums = join_summaries(tokens, self.word_vectors, ["word"], "uses").groupBy(
            "wording"
        )
        sums = sums.agg(
            F.count("*").alias("length"),
            array(*(F.sum(col("gains")[i]) for i in range(len(self.leading)))).alias(
                "gains"
            ),
            array(*bounds).alias("bounds"),
        )
        names, priors, unseen = (lit(list(values)) for values in zip(*self.leading))
        scores = transform(
            "gains",
            lambda gain, i: _score_struct(
                names[i], priors[i] + col("length") * unseen[i] + gain
            ),
        )
        return sums.select(
            "wording", "length", "bounds", array_max(scores).alias("best")
        )

    def _score_others(self, scored: DataFrame, tile_words: int) -> DataFrame:
        """Return each wording's ``best`` category per shard, for tiers that could outscore its best top category."""

        def count_buckets(
            df: DataFrame, keys: list[str], size: Column, output_col: str
        ) -> DataFrame:
            return broadcast_if_small(
                df.groupBy(*keys).agg(ceil(F.sum(size) / tile_words).alias(output_col))
            )

        tier_bounds = scored.select("*", posexplode("bounds").alias("place", "bound"))
        candidates = tier_bounds.filter(
            col("bound") + ROUNDING_TOLERANCE >= coalesce("best.score", "bound")
        )
        tier = lit([row.tier for row in self.tiers])[col("place")].alias("tier")
        candidates = candidates.select("wording", "length", "words", tier)
        queries = candidates.join(
            count_buckets(candidates, ["tier"], F.size("words"), "blocks"), "tier"
        )
        queries = queries.withColumn("block", pmod(xxhash64("wording"), "blocks"))

        # Each block receives only the score terms for its own words, split into as many shards as needed.
        block_cols = ["tier", "block"]
        tile_cols = ["tier", "block", "shard"]
        join_key = struct("tier", "word").alias("key")
        block_words = cut_lineage(
            queries.withColumn("word", explode("words"))
            .select(join_key, "block")
            .distinct()
        )
        evidence = self.other_evidence.select(
            join_key, "category", "log_prior", "log_unseen", "log_gain"
        )
        term_counts = block_words.join(evidence.groupBy("key").count(), "key").select(
            "key.tier", "block", "count"
        )
        shard_counts = count_buckets(term_counts, block_cols, col("count"), "shards")
        terms = (
            join_salted(evidence, block_words, "key")
            .select("*", "key.*")
            .join(shard_counts, block_cols)
        )
        terms = terms.withColumn("shard", pmod(xxhash64("category"), "shards")).drop(
            "key", "shards"
        )
        queries = queries.join(shard_counts, block_cols).withColumn(
            "shard", explode(sequence(lit(0), col("shards") - 1))
        )

        # Tiles are small but CPU-heavy. Set the partition count explicitly so Spark does not coalesce them.
        num_partitions = get_shuffle_partitions(scored.sparkSession)
        sides = (queries.drop("blocks", "shards"), terms)
        left, right = (
            side.repartition(num_partitions, *tile_cols).groupBy(*tile_cols)
            for side in sides
        )
        best_per_tile = left.cogroup(right).applyInArrow(
            _select_best_categories, "wording binary, category string, score double"
        )
        return best_per_tile.select(
            "wording", _score_struct(col("category"), col("score")).alias("best")
        )


def _select_best_categories(wordings: pa.Table, terms: pa.Table) -> pa.Table:
    """For each wording in a tile, return the highest-scoring category that shares a word with it, if any.

    Ties go to the category name that sorts last.
    """
    if not len(terms):
        return pa.table(
            {
                "wording": wordings["wording"][:0],
                "category": terms["category"],
                "score": np.empty(0),
            }
        )
    names = terms["category"].unique().sort("descending")
    vocabulary = terms["word"].unique()
    category_rows = terms.take(pc.index_in(names, terms["category"]))
    priors = category_rows["log_prior"].to_numpy()
    unseen = category_rows["log_unseen"].to_numpy()
    word_ids = pc.index_in(terms["word"], vocabulary).to_numpy()
    sort_order = np.argsort(word_ids, kind="stable")
    ends = np.cumsum(np.bincount(word_ids))
    categories_by_word = np.split(
        pc.index_in(terms["category"], names).to_numpy().astype(np.intp)[sort_order],
        ends,
    )
    gains_by_word = np.split(terms["log_gain"].to_numpy()[sort_order], ends)
    word_to_id = {word: word_id for word_id, word in enumerate(vocabulary.to_pylist())}

    best_index = np.zeros(len(wordings), np.intp)
    best_score = np.full(len(wordings), -np.inf)
    for row, (tokens, length) in enumerate(
        zip(wordings["words"].to_numpy(), wordings["length"].to_numpy())
    ):
        if shared_ids := [word_to_id[word] for word in tokens if word in word_to_id]:
            category_ids, weights = (
                np.concatenate([column[i] for i in shared_ids])
                for column in (categories_by_word, gains_by_word)
            )
            total_gains = np.bincount(category_ids, weights, len(names))
            scores = np.where(
                total_gains > 0, priors + length * unseen + total_gains, -np.inf
            )
            best_index[row] = scores.round(SCORE_DIGITS).argmax()
            best_score[row] = scores[best_index[row]]
    result = pa.table(
        {
            "wording": wordings["wording"],
            "category": names.take(best_index),
            "score": best_score,
        }
    )
    return result.filter(np.isfinite(best_score))


def _score_struct(category: Column, score: Column) -> Column:
    return when(
        score.isNotNull(),
        struct(F.round(score, SCORE_DIGITS).alias("score"), category.alias("category")),
    )


def train_categories(
    examples: DataFrame, top_category_count: int = TOP_CATEGORY_COUNT
) -> CategoryModel:
    """Train a model on rows with ``message`` and ``category`` columns."""
    # Every example also counts once under a null word, which gives the category's prior.
    word = explode(array_append(words("message"), lit(None))).alias("word")
    counts = cut_lineage(
        examples.select("category", word).groupBy("category", "word").count()
    )
    count = col("count")
    is_word = col("word").isNotNull()
    vocab_size = counts.filter(is_word).select("word").distinct().count()
    categories = cut_lineage(
        counts.groupBy("category").agg(
            log(F.sum(when(~is_word, count))).alias("log_prior"),
            log(
                SMOOTHING / (F.sum(when(is_word, count)) + SMOOTHING * vocab_size)
            ).alias("log_unseen"),
        )
    )
    top_categories = categories.orderBy(desc("log_prior"), "category").take(
        top_category_count
    )
    top_names = [row.category for row in top_categories]
    is_tail = ~col("category").isin(top_names)
    categories = categories.withColumn(
        "tier", when(is_tail, (col("log_prior") / log(lit(2))).cast("int"))
    )
    max_exprs = (F.max(name).alias(name) for name in ("log_prior", "log_unseen"))
    tiers = (
        categories.dropna(subset=["tier", "log_unseen"])
        .groupBy("tier")
        .agg(*max_exprs)
        .collect()
    )

    gains = counts.filter(is_word).withColumn("log_gain", log1p(count / SMOOTHING))
    evidence = cut_lineage(join_summaries(gains, categories, ["category"], "log_prior"))
    log_prob = col("log_unseen") + col("log_gain")
    max_log_probs = (
        greatest(F.max(when(col("tier") == row.tier, log_prob)), lit(row.log_unseen))
        for row in tiers
    )
    word_stats = evidence.groupBy("word").agg(
        F.sum(count).alias("uses"),
        map_from_entries(
            collect_list(when(~is_tail, struct("category", "log_gain")))
        ).alias("gains"),
        array(*max_log_probs).alias("most_added"),
    )
    ordered_gains = transform(
        lit(top_names).cast("array<string>"), lambda name: col("gains")[name]
    )
    word_vectors = cut_lineage(word_stats.withColumn("gains", ordered_gains))
    return CategoryModel(top_categories, tiers, word_vectors, evidence.filter(is_tail))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the count and accuracy of predictions that have a non-null ``category`` label."""
    is_correct = (col("predicted_category").eqNullSafe(col("category"))).cast("double")
    labelled = predictions.filter(col("category").isNotNull())
    return labelled.agg(
        F.count("*").alias("judged_records"), avg(is_correct).alias("accuracy")
    )
