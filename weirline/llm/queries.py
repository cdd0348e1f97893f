"""Predefined corpus jobs over the ``documents``, ``labels`` and ``benchmark`` tables in a data directory.

Each job returns per-document results. Use the underlying operators to get the texts, spans and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from weirline.llm import (
    decontamination,
    language_model,
    line_dedup,
    mixing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
)
from weirline.llm.classifiers import Classifier, with_scores
from weirline.llm.corpus import in_fold, read_corpus_table
from weirline.plans.shapes import cut_lineage
from weirline.sources.folders import create_run_folder

QUALITY_THRESHOLD = 0.3
# The held-out fold for each model, as (fold index, number of folds).
LANGUAGE_MODEL_FOLD = (1, 5)
QUALITY_FOLD = (0, 5)
TOXICITY_FOLD = (2, 4)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _predict(
    docs: DataFrame, classifier: Classifier, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return with_scores(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base check and its language's cutoffs."""
    metrics = cut_lineage(
        quality_rules.compute_quality_metrics(
            read_corpus_table(spark, data_dir, "documents")
        )
    )
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics, read_corpus_table(spark, data_dir, "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality_rules.apply_cutoffs(metrics, cutoffs)
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of at most 16 MiB of text, and return each document's shard assignment."""
    shards = sharding.write_shards(
        read_corpus_table(spark, data_dir, "documents"),
        create_run_folder(spark, "shards"),
    )
    return shards.select(
        "doc_id", "n_bytes", "shard", "depth", "shard_bytes", "shard_docs", "oversized"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on 80% of the documents."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    model = language_model.fit(
        docs.filter(~held_out), create_run_folder(spark, "language-model")
    )
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix with sources weighted 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "words_before"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the lines and runs of lines that occur earlier in the corpus."""
    return line_dedup.remove_repeated_runs(_read_texts(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality, holding out 20% of the labels for evaluation."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(*QUALITY_FOLD)
    classifier = quality_classifier.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predict(docs, classifier, held_out, QUALITY_THRESHOLD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and summarize the matching items."""
    index = decontamination.build_index(
        _read_texts(spark, data_dir), create_run_folder(spark, "postings")
    )
    matches = decontamination.search(
        index, read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.summarize_contamination(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and return per-document counts and a digest of the remaining bytes."""
    return substring_dedup.remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def train_toxicity_classifier(spark: SparkSession, data_dir: str) -> Classifier:
    """Train the toxicity classifier on all labels except the held-out 25%."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_FOLD)
    )
    return toxicity.fit(_read_texts(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic, holding out 25% of the labels for evaluation."""
    classifier = train_toxicity_classifier(spark, data_dir)
    return _predict(
        _read_texts(spark, data_dir),
        classifier,
        in_fold(*TOXICITY_FOLD),
        toxicity.THRESHOLD,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest ID in its connected component (Hamming distance <= 4 per edge)."""
    return simhash.near_duplicate_groups(_read_texts(spark, data_dir)).select(
        "doc.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )
