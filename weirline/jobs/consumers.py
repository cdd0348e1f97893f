"""Jobs that report consumer group offsets, lag and offset gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weirline.operators import offsets
from weirline.plans.shapes import cut_lineage
from weirline.records import ARRIVAL_ORDER
from weirline.sources.folders import Folder, create_run_folder
from weirline.sources.journal import Journal
from weirline.sources.tables import read_records, read_table


def group_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest committed offset for each consumer group, topic and partition."""
    return offsets.get_latest_commits(read_table(spark, sf_dir, "offset_commits"))


def commit_rewinds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the commits that rewound a group's offset and may have caused duplicates in its output."""
    return offsets.find_rewinds(read_table(spark, sf_dir, "offset_commits"))


def consumer_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each group's lag in records and the arrival time of its oldest unread record."""

    def read_topic(name: str) -> DataFrame:
        return read_table(spark, sf_dir, name).select(
            lit(name).alias("topic"), *ARRIVAL_ORDER
        )

    committed_offsets = cut_lineage(
        group_offsets(spark, sf_dir).select(*offsets.GROUP_PARTITION, "next_offset")
    )
    return offsets.with_consumer_lag(
        committed_offsets, read_topic("input_records").union(read_topic("dead_letters"))
    )


def start_positions(
    spark: SparkSession, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Resolve and save each group's start offsets in the input topic, and count the records it will read.

    The offsets are saved in ``folder``, or in a new folder by default. A later run on that folder resolves only new
    groups and partitions, so a restart does not skip records that arrived between runs.
    """
    commits = read_table(spark, sf_dir, "offset_commits").filter(
        col("topic") == "input_records"
    )
    groups = read_table(spark, sf_dir, "consumer_groups")
    records = cut_lineage(read_records(spark, sf_dir, "arrived_at"))
    journal = Journal(
        Folder(spark, folder) if folder else create_run_folder(spark, "starts")
    )
    start_offsets = offsets.resolve_start_offsets(groups, commits, records)
    if (existing_offsets := journal.find("starts")) is not None:
        start_offsets = start_offsets.join(
            existing_offsets, ["group_name", "partition_id"], "left_anti"
        )
    with journal.commit() as commit:
        commit.append("starts", start_offsets)
    return offsets.with_records_read(journal.read("starts"), records)


def offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find missing offset ranges in the consumed topic, to check for data loss after stops and restarts."""
    return offsets.gaps(read_records(spark, sf_dir, "arrived_at"))
