"""Key-value state stores, one per topic partition, represented as DataFrames.

An entry holds a ``store_key``, its ``store_value`` and the ``source_offset`` of the record that wrote it.
A tombstone is an entry with a null value. It is retained so that an older record cannot restore a deleted key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from weirline.plans.ordering import offset_order
from weirline.plans.scans import with_running_aggregates

STORE_KEY = ("partition_id", "store_key")


def load_saved_store(stored_entries: DataFrame, store_name: str) -> DataFrame:
    """Return the entries that a previous run saved in ``store_name``, with a null source offset."""
    entries = stored_entries.filter(col("store_name") == store_name)
    return entries.select(
        *STORE_KEY, "store_value", lit(None).cast("bigint").alias("source_offset")
    )


def to_store_entries(
    records: DataFrame,
    key: Column | str = "record_key",
    value: Column | str = "record_value",
) -> DataFrame:
    """Convert records to store entries, dropping those with a null key."""
    entries = records.select("partition_id", key, value, "record_offset")
    return entries.toDF(*STORE_KEY, "store_value", "source_offset").filter(
        col("store_key").isNotNull()
    )


def latest_entries(entries: DataFrame) -> DataFrame:
    """Return the entry with the highest offset for each key. Hot keys are pre-aggregated before the shuffle."""
    latest = entries.groupBy(*STORE_KEY).agg(
        F.max(struct("source_offset", "store_value")).alias("latest")
    )
    return latest.select(*STORE_KEY, "latest.store_value", "latest.source_offset")


def drop_tombstones(entries: DataFrame) -> DataFrame:
    """Drop tombstones (entries with a null value)."""
    return entries.filter(col("store_value").isNotNull())


def with_size_changes(
    records: DataFrame, previous_entries: DataFrame | None = None
) -> DataFrame:
    """Add ``size_change``: 1 if the record adds a key to its store, -1 if it deletes one, else 0.

    ``previous_entries`` holds the store's entries before these records, excluding tombstones.
    """
    has_key = col("store_key").isNotNull()
    has_value = col("record_value").isNotNull().cast("bigint")
    current_write = struct(
        col("record_offset").alias("source_offset"), has_value.alias("present")
    )
    initial_state = None
    if previous_entries is not None:
        initial_state = previous_entries.withColumn(
            "last_write",
            struct("source_offset", lit(1).cast("bigint").alias("present")),
        )
    with_last_write = with_running_aggregates(
        records.withColumn("store_key", col("record_key")),
        STORE_KEY,
        offset_order(),
        {"last_write": (F.max, current_write)},
        exclusive=True,
        start=initial_state,
    )
    size_change = when(
        has_key, has_value - coalesce("last_write.present", lit(0))
    ).otherwise(0)
    return with_last_write.select(*records.columns, size_change.alias("size_change"))


def store_sizes(
    changes: DataFrame, previous_sizes: DataFrame | None = None
) -> DataFrame:
    """Add the running ``store_size`` after each record. ``previous_sizes`` holds each partition's initial size."""
    return with_running_aggregates(
        changes,
        ["partition_id"],
        offset_order(),
        {"store_size": (F.sum, col("size_change"))},
        start=previous_sizes,
    )
