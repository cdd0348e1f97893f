"""Convert messages to records, assign partitions and offsets, and reconcile broker acknowledgements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from weirline.functions import payload
from weirline.plans.joins import join_summaries
from weirline.plans.ordering import Ordering
from weirline.plans.scans import with_row_numbers
from weirline.plans.shapes import cut_lineage, union_optional
from weirline.records import POSITION

PARTITIONS = 16


def to_records(
    df: DataFrame, key: Column, category: Column, message: Column, created_at: Column
) -> DataFrame:
    """Convert each row to a keyed JSON record, without assigning a partition or offset."""
    value = payload.encode(category, message)
    return df.withColumns(
        {"record_key": key, "record_value": value, "created_at": created_at}
    )


def with_positions(
    records: DataFrame, order: Ordering, num_partitions: int, published: DataFrame
) -> DataFrame:
    """Assign topic partitions and offsets. Offsets follow ``order`` and continue after those in ``published``.

    Records are hash-partitioned by key. Those with a null key are distributed across all partitions.
    """
    key = col("record_key")
    partition_hash = when(key.isNull(), xxhash64(*order.keys)).otherwise(xxhash64(key))
    partitioned = records.withColumn(
        "partition_id", pmod(partition_hash, lit(num_partitions))
    )
    end_offsets = published.groupBy("partition_id").agg(
        (F.max("record_offset") + 1).alias("next_offset")
    )
    numbered = with_row_numbers(
        partitioned, ["partition_id"], order, "next_offset", end_offsets
    )
    return numbered.withColumn("record_offset", col("next_offset") - 1).drop(
        "next_offset"
    )


def summarize_receipts(receipts: DataFrame) -> DataFrame:
    """Summarize the offset range written per partition and the failed sends per error message."""
    is_written = col("partition_id").isNotNull() & col("record_offset").isNotNull()
    offset = when(is_written, col("record_offset"))
    return receipts.groupBy(
        when(is_written, "written").otherwise("failed").alias("outcome"),
        when(is_written, col("partition_id")).alias("partition_id"),
        when(~is_written, col("error_message")).alias("error_message"),
    ).agg(
        count("*").alias("receipt_count"),
        count_distinct("message_id").alias("message_count"),
        F.min(offset).alias("min_offset"),
        F.max(offset).alias("max_offset"),
    )


def audit_deliveries(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each message's delivery ``status``: ``unsent``, ``failed``, ``contested``, ``doubled`` or ``delivered``.

    ``contested`` means the same partition and offset were acknowledged for multiple messages, so one may be lost.
    """
    receipt_counts = cut_lineage(
        receipts.groupBy("message_id", *POSITION).agg(count("*").alias("receipts"))
    )
    is_written = col("partition_id").isNotNull() & col("record_offset").isNotNull()
    duplicate_positions = (
        receipt_counts.filter(is_written)
        .groupBy(*POSITION)
        .count()
        .filter(col("count") > 1)
    )
    conflicts = join_summaries(
        receipt_counts.filter(is_written), duplicate_positions, POSITION, "count"
    )
    per_message = (
        union_optional(
            receipt_counts, conflicts.select("message_id", lit(True).alias("contested"))
        )
        .groupBy("message_id")
        .agg(
            F.sum("receipts").alias("receipt_count"),
            count_if(is_written).alias("position_count"),
            bool_or("contested").alias("contested"),
        )
    )
    status = (
        when(col("receipt_count") == 0, "unsent")
        .when(col("position_count") == 0, "failed")
        .when(col("contested"), "contested")
        .when(col("position_count") > 1, "doubled")
        .otherwise("delivered")
    )
    audited = messages.join(per_message, "message_id", "left").fillna(
        {"receipt_count": 0, "position_count": 0}
    )
    return audited.select(
        "message_id", "receipt_count", "position_count", status.alias("status")
    )
