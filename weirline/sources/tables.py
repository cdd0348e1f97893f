"""Batch and streaming access to Parquet tables with explicit schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weirline.records import HEADERS_TYPE, POSITION, POSITION_KEY, RECORD_SCHEMA
from weirline.session import get_shuffle_partitions
from weirline.sources.folders import Folder
from weirline.stops import reporting_stops

SCHEMAS = {
    "input_records": RECORD_SCHEMA,
    "dead_letters": f"{RECORD_SCHEMA}, prior_offset bigint",
    "wire_records": (
        "topic string, partition_id bigint, record_offset bigint, created_at timestamp, "
        f"key_bytes binary, value_bytes binary, headers {HEADERS_TYPE}"
    ),
    "call_failures": (
        "partition_id bigint, record_offset bigint, attempt int, failed_at timestamp, "
        "error_class string, error_message string"
    ),
    "error_classes": "class_name string, parent_name string",
    "outbox_messages": (
        "message_id bigint, queued_at timestamp, message_key string, category string, message_text string"
    ),
    "send_receipts": (
        "receipt_id bigint, message_id bigint, acked_at timestamp, "
        "partition_id bigint, record_offset bigint, error_message string"
    ),
    "poll_batches": (
        "batch_id bigint, consumer_name string, polled_at timestamp, polled_records array<struct<"
        "partition_id: bigint, record_offset: bigint, record_key: string, record_value: string>>"
    ),
    "stored_entries": "store_name string, partition_id bigint, store_key string, store_value string",
    "offset_commits": (
        "commit_id bigint, group_name string, topic string, partition_id bigint, "
        "next_offset bigint, committed_at timestamp"
    ),
    "consumer_groups": "group_name string, reset_policy string, started_at timestamp",
    # `ts` is stored without a time zone; declaring it as `timestamp` reads it as UTC.
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
}

BATCH_BYTES_SETTING = "spark.weirline.microBatchBytes"
BATCH_BYTES_PER_TASK = 256 * 2**20


def micro_batch_bytes(spark: SparkSession) -> int:
    """Return the target micro-batch size in bytes. The default scales with the number of shuffle partitions."""
    return int(
        spark.conf.get(
            BATCH_BYTES_SETTING,
            str(BATCH_BYTES_PER_TASK * get_shuffle_partitions(spark)),
        )
    )


def table_location(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return Folder(spark, data_dir) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of a table, including duplicates."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        table_location(spark, data_dir, name).uri
    )


def read_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated input records, selecting the position and ``columns`` (all columns by default).

    The result is partitioned by position, so joining on it requires no additional shuffle.
    """
    records = read_table(spark, data_dir, "input_records")
    selected_df = (
        records.select(*dict.fromkeys((*POSITION, *columns))) if columns else records
    )
    return selected_df.dropDuplicates(list(POSITION_KEY))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of size-limited micro-batches, with no ordering guarantee.

    Jobs that depend on record order should use ``replay_table`` instead.
    """
    if not table_location(spark, data_dir, name).exists():
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", micro_batch_bytes(spark)
    )
    # The file source only accepts a single file as a glob pattern, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def write_table(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. Fails if the directory already exists."""
    with reporting_stops():
        df.write.partitionBy(*partition_by).parquet(folder.uri)
    quoted_columns = ("`" + name.replace("`", "``") + "`" for name in df.columns)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(folder.uri)
        .select(*quoted_columns)
    )
