"""Analyze consumer group offsets: commits, start offsets, consumer lag and offset gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    unix_millis,
    when,
)

from weirline.plans.ordering import offset_order, time_order
from weirline.plans.scans import (
    Aggregates,
    with_running_aggregates,
    with_aggregates_as_of,
)
from weirline.plans.shapes import cut_lineage

GROUP_PARTITION = ("group_name", "topic", "partition_id")
GROUP_SALT_BUCKETS = 16


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return each group's latest commit per topic partition, which may not be its highest offset after a rewind."""
    return commits.groupBy(*GROUP_PARTITION).agg(
        max_by("next_offset", struct("committed_at", "commit_id")).alias("next_offset"),
        unix_millis(F.max("committed_at")).alias("committed_ms"),
        F.max("next_offset").alias("highest_offset"),
        count("*").alias("commit_count"),
    )


def find_rewinds(commits: DataFrame) -> DataFrame:
    """Return the commits that moved a group's offset backwards, causing it to reprocess records."""
    order_columns = ("committed_at", "commit_id")
    aggregates = {"previous": (F.max, struct(*order_columns, "next_offset"))}
    with_previous = with_running_aggregates(
        commits,
        GROUP_PARTITION,
        time_order(commits, order_columns),
        aggregates,
        exclusive=True,
    )
    rewound_offsets = col("previous.next_offset") - col("next_offset")
    return with_previous.filter(rewound_offsets > 0).select(
        "commit_id",
        *GROUP_PARTITION,
        unix_millis("committed_at").alias("committed_ms"),
        "next_offset",
        rewound_offsets.alias("rewound_offsets"),
    )


def with_consumer_lag(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``end_offset``, ``lag_records`` and ``oldest_waiting_ms`` for each ``next_offset``, counting duplicates once."""
    partition_keys = ["topic", "partition_id"]
    lag_aggregates = {
        "lag_records": (F.sum, lit(1)),
        "oldest_waiting_ms": (F.min, unix_millis("arrived_at")),
    }
    end_offsets = records.groupBy(*partition_keys).agg(
        (F.max("record_offset") + 1).alias("end_offset")
    )
    deduplicated = records.select(
        *partition_keys, "record_offset", "arrived_at"
    ).distinct()
    lag = _aggregate_from_offset(
        positions, "next_offset", deduplicated, partition_keys, lag_aggregates
    ).fillna({"lag_records": 0})
    return lag.join(end_offsets, partition_keys, "left").select(
        *positions.columns, "end_offset", *lag_aggregates
    )


def resolve_start_offsets(
    groups: DataFrame, commits: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the ``start_offset`` and its ``origin`` for every group and partition of one topic.

    An offset committed at or before the group's ``started_at`` takes precedence. Otherwise, ``reset_policy``
    selects the partition's earliest record or, by default, skips records that arrived before the start.
    """
    join_keys = ["group_name", "partition_id"]
    prior_commits = commits.join(groups, "group_name").filter(
        col("committed_at") <= col("started_at")
    )
    committed_offsets = get_latest_commits(prior_commits).select(
        *join_keys, "next_offset"
    )
    partitions = records.groupBy("partition_id").agg(
        F.min("record_offset").alias("lowest_offset")
    )
    candidates = _with_max_offset_before_start(
        cut_lineage(_pair_groups_with_partitions(groups, partitions)), records
    ).join(committed_offsets, join_keys, "left")

    has_commit = col("next_offset").isNotNull()
    from_earliest = col("reset_policy").eqNullSafe("earliest")
    latest_offset = when(~from_earliest, col("highest_arrived") + 1)
    return candidates.select(
        *join_keys,
        when(has_commit, "saved")
        .when(from_earliest, "earliest")
        .otherwise("latest")
        .alias("origin"),
        coalesce("next_offset", latest_offset, "lowest_offset").alias("start_offset"),
    )


def with_records_read(start_offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``records_read``, the number of records at or after each ``start_offset``."""
    aggregates = {"records_read": (F.sum, lit(1))}
    return _aggregate_from_offset(
        start_offsets, "start_offset", records, ["partition_id"], aggregates
    ).fillna({"records_read": 0})


def gaps(records: DataFrame) -> DataFrame:
    """Return the offset ranges missing between consecutive records of each partition."""
    offset = col("record_offset")
    previous_offset = col("previous_offset")
    with_previous = with_running_aggregates(
        records,
        ["partition_id"],
        offset_order(),
        {"previous_offset": (F.max, offset)},
        exclusive=True,
    )
    return with_previous.filter(previous_offset + 1 < offset).select(
        "partition_id",
        (previous_offset + 1).alias("gap_start"),
        (offset - 1).alias("gap_end"),
        (offset - previous_offset - 1).alias("missing_count"),
        unix_millis("arrived_at").alias("resumed_ms"),
    )


def _pair_groups_with_partitions(groups: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return the cross product of groups and partitions, since every group reads every partition.

    Groups are salted and each partition is replicated to every salt bucket, so this can
    run as a shuffle join and neither side has to fit on one machine.
    """
    salted_groups = groups.withColumn(
        "slot", pmod(F.hash("group_name"), lit(GROUP_SALT_BUCKETS))
    )
    replicated_partitions = partitions.withColumn(
        "slot", explode(sequence(lit(0), lit(GROUP_SALT_BUCKETS - 1)))
    )
    return salted_groups.join(replicated_partitions, "slot").drop("slot")


def _with_max_offset_before_start(
    group_partitions: DataFrame, records: DataFrame
) -> DataFrame:
    """Add the highest offset that arrived in the partition strictly before ``started_at``."""
    # A null offset sorts each probe row before records with the same timestamp.
    probes = group_partitions.withColumns(
        {"arrived_at": col("started_at"), "record_offset": lit(None).cast("bigint")}
    )
    order = time_order(records, ("arrived_at", "record_offset"))
    return with_aggregates_as_of(
        probes,
        records,
        ["partition_id"],
        order,
        {"highest_arrived": (F.max, col("record_offset"))},
    )


def _aggregate_from_offset(
    positions: DataFrame,
    offset_column: str,
    records: DataFrame,
    partition_keys: Sequence[str],
    aggregates: Aggregates,
) -> DataFrame:
    """Add aggregates over the records at or after each position."""
    probes = positions.withColumn("record_offset", col(offset_column))
    return with_aggregates_as_of(
        probes, records, partition_keys, offset_order().reversed(), aggregates
    ).drop("record_offset")
