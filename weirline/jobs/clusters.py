"""Jobs that split records into 5-second batches or polls and group each into clusters by category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from weirline.operators import clusters
from weirline.operators.clusters import BATCH_MS, CLUSTER_KEY
from weirline.operators.payloads import with_category
from weirline.operators.polls import simulate_polls
from weirline.operators.transforms import explode_batches
from weirline.plans.ordering import time_order
from weirline.records import ARRIVAL_ORDER, KEY_AND_VALUE, POSITION
from weirline.sources.folders import create_run_folder
from weirline.sources.replay import replay_table
from weirline.sources.tables import read_records, read_table, stream_table
from weirline.streaming.clusters import (
    BufferedClusterJob,
    ClusterSizeJob,
    LiveClusterJob,
    PolledClusterJob,
)


def buffered_error_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect each category's payloads and their keys per 5 s arrival-time window, in arrival order."""
    job = BufferedClusterJob(create_run_folder(spark, "buffered-clusters"))
    job.run_after_each(
        replay_table(spark, sf_dir, "input_records", (*ARRIVAL_ORDER, *KEY_AND_VALUE))
    )
    return _member_report(job.results())


def live_buffer_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group payloads by category in 5 s wall-clock batches while records are being written to the topic."""
    job = LiveClusterJob(create_run_folder(spark, "live-clusters"))
    job.follow(
        replay_table(
            spark, sf_dir, "input_records", (*ARRIVAL_ORDER, *KEY_AND_VALUE), restarts=1
        ),
        BATCH_MS,
    )
    return _member_report(job.results())


def polled_error_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each poll's records into one list of unmodified payloads per category."""
    job = PolledClusterJob(create_run_folder(spark, "polled-clusters"))
    job.run(stream_table(spark, sf_dir, "poll_batches"))
    return job.results()


def unbatch_polls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode poll batches into individual records, each with its index within the poll."""
    exploded_df = explode_batches(
        read_table(spark, sf_dir, "poll_batches"), "polled_records"
    )
    polled_ms = unix_millis("polled_at").alias("polled_ms")
    return exploded_df.select(
        "batch_id", "element_no", "consumer_name", polled_ms, *POSITION, *KEY_AND_VALUE
    )


def cluster_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the size of every cluster without shuffling payloads."""
    job = ClusterSizeJob(create_run_folder(spark, "cluster-sizes"))
    job.run(stream_table(spark, sf_dir, "input_records"))
    return job.results()


def batch_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records in each 5 s batch, including empty batches so that outages show as zeros."""
    return clusters.compute_batch_sizes(read_records(spark, sf_dir, "arrived_at"))


def capped_clusters(
    spark: SparkSession, sf_dir: str, *, examples: int = 5
) -> DataFrame:
    """Return each cluster's exact size and only its first members, so that large clusters stay readable."""
    valid_df = with_category(read_table(spark, sf_dir, "input_records")).filter(
        ~col("malformed")
    )
    members = valid_df.select(
        *ARRIVAL_ORDER, clusters.batch_start(), "category", "record_value"
    ).distinct()
    first_members = clusters.get_first_members(members, examples)
    return first_members.select(
        *POSITION, *CLUSTER_KEY, "member_no", "cluster_size", "record_value"
    )


def capped_polls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate polling at most 500 records every 5 s, and report each poll's size, wait time and backlog."""
    order = time_order(read_table(spark, sf_dir, "input_records"))
    return simulate_polls(read_records(spark, sf_dir, "arrived_at"), order)


def _member_report(members: DataFrame) -> DataFrame:
    return members.select(
        *POSITION,
        *CLUSTER_KEY,
        "member_no",
        "cluster_size",
        col("record_key").alias("orig_key"),
        col("record_value").alias("payload"),
    )
