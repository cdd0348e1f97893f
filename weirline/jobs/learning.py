"""ML jobs on recorded traffic. Models train on the first 80% of the time range and are evaluated on the rest."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weirline.learning import categories, groups, risk
from weirline.learning.features import before_cutoff
from weirline.operators.payloads import with_message
from weirline.plans.shapes import cut_lineage
from weirline.records import POSITION
from weirline.sources.folders import Folder, create_run_folder
from weirline.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def learn_missing_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a category from the message for unlabelled records and records after the training cutoff."""
    records = read_table(spark, sf_dir, "input_records")
    folder = create_run_folder(spark, "category-model")
    is_training = (before_cutoff(records) & col("category").isNotNull()).alias("trains")
    messages = (
        with_message(records)
        .dropna(subset="message")
        .select(*POSITION, "category", "message", is_training)
    )
    messages = cut_lineage(messages.distinct())
    model = categories.train_categories(messages.filter("trains"))
    predictions = write_table(
        model.predict(messages.filter(~col("trains"))).drop("message"),
        folder / "predictions",
    )
    _save_quality_metrics(categories.accuracy(predictions), folder)
    return predictions.select(
        *POSITION, col("category").alias("known_category"), "predicted_category"
    )


def learn_failure_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model to predict first-call failures, and score the records after the training cutoff."""
    records = read_table(spark, sf_dir, "input_records")
    folder = create_run_folder(spark, "risk-model")
    first_failures = read_table(spark, sf_dir, "call_failures").filter(
        col("attempt") == 1
    )
    labels = first_failures.select(*POSITION, lit(True).alias("failed")).distinct()
    features = (
        risk.with_risk_features(records)
        .select(*POSITION, "traits", before_cutoff(records).alias("trains"))
        .distinct()
    )
    labelled = cut_lineage(
        features.join(labels, list(POSITION), "left").fillna({"failed": False})
    )
    scored = risk.train_risk(labelled.filter("trains")).score(
        labelled.filter(~col("trains"))
    )
    scores = write_table(scored.select(*POSITION, "failed", "risk"), folder / "scores")
    _save_quality_metrics(risk.compute_auc(scores), folder)
    return scores


def learn_error_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster similar dead letters across declared categories, and join each to its group's ticket."""
    features = groups.with_text_features(read_table(spark, sf_dir, "dead_letters"))
    dead_letters = cut_lineage(
        features.select(*POSITION, "category", "words", "headline").distinct()
    )
    folder = create_run_folder(spark, "error-groups")
    grouped = write_table(
        groups.assign_groups(dead_letters).drop("words"), folder / "letters"
    )
    tickets = write_table(groups.tickets(grouped), folder / "tickets")
    return grouped.join(tickets, "group_id").select(
        *POSITION, "category", *tickets.columns
    )


def _save_quality_metrics(metrics: DataFrame, folder: Folder) -> None:
    """Write a model's single row of evaluation metrics alongside its results, and log it."""
    log.info(
        "quality after the cutoff: %s",
        write_table(metrics, folder / "quality").first().asDict(),
    )
