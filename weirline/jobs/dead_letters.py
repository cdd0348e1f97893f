"""Jobs that monitor, cluster, trace and redrive records in the dead-letter topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from weirline.operators.chains import trace_chains
from weirline.operators.dead_letters import cause_lines, cluster_letters
from weirline.records import KEY_AND_VALUE, POSITION
from weirline.sources.folders import create_run_folder
from weirline.sources.replay import replay_table
from weirline.sources.tables import read_table
from weirline.streaming.deployment import Publisher
from weirline.streaming.topics import TransformJob


def dead_letter_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the dead-letter topic across a restart and write one log line per cause header."""
    job = TransformJob(create_run_folder(spark, "cause-log"), cause_lines)
    job.run_after_each(replay_table(spark, sf_dir, "dead_letters", restarts=1))
    return job.results().select(
        *POSITION, "cause_no", *KEY_AND_VALUE, "cause", "log_line"
    )


def dead_letter_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group dead letters by category and cause pattern, so that one ticket covers one problem."""
    return cluster_letters(read_table(spark, sf_dir, "dead_letters"))


def dead_letter_redrive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Republish dead letters that have no later replay to the input topic, without their cause headers.

    Each is reported with its dead-letter partition and offset. The redrive runs twice; the second run is a no-op.
    """
    dead_letters = read_table(spark, sf_dir, "dead_letters")
    publisher = Publisher(create_run_folder(spark, "redrive"))
    publisher.redrive(dead_letters)
    publisher.redrive(dead_letters)
    return publisher.published().select(
        col("letter_partition").alias("partition_id"),
        col("letter_offset").alias("record_offset"),
        "topic",
        *KEY_AND_VALUE,
        concat_ws(",", col("headers")["header_key"]).alias("header_names"),
    )


def replay_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each dead letter to the root of its replay chain, to find records that fail repeatedly."""
    return trace_chains(read_table(spark, sf_dir, "dead_letters"))
