"""Compute exact topic, partition and key statistics. Hot keys are partially aggregated before the first shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    posexplode,
    struct,
    unix_millis,
    when,
)

from weirline.functions.text import byte_length, is_utf8
from weirline.plans.shapes import cut_lineage
from weirline.records import ARRIVAL_ORDER, KEY_AND_VALUE, POSITION


def summarize_topics(raw_records: DataFrame) -> DataFrame:
    """Return each topic's partition, record and byte counts and event time range from a dump of binary records."""
    size = (byte_length("key_bytes") + byte_length("value_bytes")).alias("size")
    return (
        raw_records.select("topic", *POSITION, "created_at", size)
        .distinct()
        .groupBy("topic")
        .agg(
            count_distinct("partition_id").alias("partition_count"),
            count("*").alias("record_count"),
            F.sum("size").alias("byte_count"),
            unix_millis(F.min("created_at")).alias("first_created_ms"),
            unix_millis(F.max("created_at")).alias("last_created_ms"),
        )
    )


def summarize_partitions(records: DataFrame) -> DataFrame:
    """Return each partition's record count and share, value bytes, distinct key count and most frequent key."""
    key_stats = (
        records.select(
            *POSITION, "record_key", byte_length("record_value").alias("size")
        )
        .distinct()
        .groupBy("partition_id", "record_key")
        .agg(count("*").alias("records"), F.sum("size").alias("size"))
    )
    sort_key = when(
        col("record_key").isNotNull(),
        struct((-col("records")).alias("fewest"), "record_key"),
    )
    partition_stats = cut_lineage(
        key_stats.groupBy("partition_id").agg(
            F.sum("records").alias("record_count"),
            F.sum("size").alias("value_bytes"),
            count("record_key").alias("key_count"),
            F.min(sort_key).alias("busiest"),
        )
    )
    return partition_stats.select(
        "partition_id",
        "record_count",
        (
            col("record_count") / partition_stats.agg(F.sum("record_count")).scalar()
        ).alias("record_share"),
        "value_bytes",
        "key_count",
        col("busiest.record_key").alias("busiest_key"),
        coalesce(-col("busiest.fewest"), lit(0)).alias("busiest_count"),
    )


def summarize_keys(records: DataFrame) -> DataFrame:
    """Return the record and partition counts, arrival time range and latest value for each non-null key."""
    keyed_records = (
        records.filter(col("record_key").isNotNull())
        .select(*ARRIVAL_ORDER, *KEY_AND_VALUE)
        .distinct()
    )
    return keyed_records.groupBy("record_key").agg(
        count("*").alias("record_count"),
        count_distinct("partition_id").alias("partition_count"),
        unix_millis(F.min("arrived_at")).alias("first_arrived_ms"),
        unix_millis(F.max("arrived_at")).alias("last_arrived_ms"),
        max_by("record_value", struct(*ARRIVAL_ORDER)).alias("latest_value"),
    )


def summarize_headers(records: DataFrame) -> DataFrame:
    """Count the records, occurrences, null values and non-UTF-8 values for each header key."""
    value = col("header.header_value")
    headers = records.select(
        *POSITION, posexplode("headers").alias("place", "header")
    ).dropna(subset="header")
    header_flags = headers.select(
        *POSITION,
        "place",
        "header.header_key",
        value.isNull().alias("null"),
        is_utf8(value).alias("text")
    )
    return (
        header_flags.distinct()
        .groupBy("header_key")
        .agg(
            count_distinct(*POSITION).alias("record_count"),
            count("*").alias("header_count"),
            count_if("null").alias("null_values"),
            count_if(~col("text")).alias("binary_values"),
        )
    )
