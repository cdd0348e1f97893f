"""Jobs that publish, read, convert and summarize entire topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    md5,
    octet_length,
    unix_millis,
)

from weirline.functions.headers import header_count
from weirline.functions.text import byte_length
from weirline.functions.times import utc_date, utc_hour
from weirline.operators import profiles, publishing
from weirline.operators.transforms import decode_records, encode_records
from weirline.records import (
    DEAD_LETTER_TOPIC,
    INPUT_TOPIC,
    KEY_AND_VALUE,
    POSITION,
    RECORD_COLUMNS,
)
from weirline.sources.folders import create_run_folder
from weirline.sources.replay import replay_table
from weirline.sources.tables import read_table, stream_table, write_table
from weirline.streaming.deployment import Publisher
from weirline.streaming.topics import ObservedCopyJob, DeduplicationJob, TransformJob


def publish_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the outbox as keyed JSON records and return each message's assigned partition and offset."""
    publisher = Publisher(create_run_folder(spark, "publish"))
    publisher.publish(read_table(spark, sf_dir, "outbox_messages"))
    return publisher.published().select(
        "message_id", "topic", *KEY_AND_VALUE, *POSITION
    )


def send_receipt_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize producer receipts: offset ranges written per partition and failure counts per error."""
    return publishing.summarize_receipts(
        read_table(spark, sf_dir, "send_receipts").drop("acked_at").distinct()
    )


def delivery_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the outbox with receipts to find unsent, failed, duplicated or possibly overwritten messages."""
    receipts = (
        read_table(spark, sf_dir, "send_receipts")
        .select("receipt_id", "message_id", *POSITION)
        .distinct()
    )
    return publishing.audit_deliveries(
        read_table(spark, sf_dir, "outbox_messages"), receipts
    )


def multi_topic_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the input and dead-letter topics as one stream. The checkpoint tracks progress per topic."""

    def read_topic(table_name: str, topic_name: str) -> DataFrame:
        return stream_table(spark, sf_dir, table_name).select(
            *RECORD_COLUMNS, lit(topic_name).alias("topic")
        )

    job = TransformJob(
        create_run_folder(spark, "merged-topics"), partition_by=["topic"]
    )
    job.run(
        read_topic("input_records", INPUT_TOPIC).union(
            read_topic("dead_letters", DEAD_LETTER_TOPIC)
        )
    )
    return job.results().select(
        "topic",
        *POSITION,
        *KEY_AND_VALUE,
        unix_millis("created_at").alias("created_ms"),
        header_count("headers").alias("header_count"),
    )


def decode_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode binary records and write them partitioned by topic. Invalid UTF-8 is flagged without failing the job."""
    decoded = decode_records(read_table(spark, sf_dir, "wire_records").distinct())
    written = write_table(decoded, create_run_folder(spark, "decoded"), ["topic"])
    # An empty string cannot name a partition directory, so an empty topic name is read back as null.
    return written.fillna({"topic": ""}).select(
        "topic", *POSITION, *KEY_AND_VALUE, "key_valid", "value_valid"
    )


def encode_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the input topic as the bytes a broker stores and return each record's hex key, value size and MD5."""
    encoded = encode_records(read_table(spark, sf_dir, "input_records").distinct())
    return write_table(encoded, create_run_folder(spark, "encoded")).select(
        *POSITION,
        lower(F.hex("key_bytes")).alias("key_hex"),
        octet_length("value_bytes").alias("value_size"),
        md5("value_bytes").alias("value_md5"),
    )


def archive_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the input topic partitioned by UTC event date and hour, and return statistics per partition.

    The job runs twice. It is idempotent, so the second run writes no records.
    """
    partition_cols = ["record_date", "record_hour"]

    def partition_by_hour(records: DataFrame) -> DataFrame:
        dated = records.withColumns(
            {
                "record_date": utc_date("created_at"),
                "record_hour": utc_hour("created_at"),
            }
        )
        # Rebalance to coalesce a low-volume hour into one file and split a skewed hour across tasks.
        return dated.hint("rebalance", *map(col, partition_cols))

    job = TransformJob(
        create_run_folder(spark, "archive"), partition_by_hour, partition_cols
    )
    stream = stream_table(spark, sf_dir, "input_records")
    job.run(stream)
    job.run(stream)
    archive = job.results()
    return archive.groupBy(*partition_cols).agg(
        count("*").alias("record_count"),
        count_if(col("record_value").isNull()).alias("null_values"),
        F.sum(byte_length("record_value")).alias("value_bytes"),
        F.sum(header_count("headers")).alias("header_count"),
    )


def peek_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the input topic unchanged, including duplicates, and aggregate the metrics observed per micro-batch."""
    value_size = byte_length("record_value")
    created_ms = unix_millis("created_at")
    metrics = {
        "row_count": (count("*"), F.sum),
        "null_keys": (count_if(col("record_key").isNull()), F.sum),
        "null_values": (count_if(col("record_value").isNull()), F.sum),
        "value_bytes": (coalesce(F.sum(value_size), lit(0)), F.sum),
        "max_value_bytes": (coalesce(F.max(value_size), lit(0)), F.max),
        "min_created_ms": (F.min(created_ms), F.min),
        "max_created_ms": (F.max(created_ms), F.max),
    }
    job = ObservedCopyJob(
        create_run_folder(spark, "peek"),
        {name: batch_agg for name, (batch_agg, _) in metrics.items()},
    )
    job.run(stream_table(spark, sf_dir, "input_records"))
    return job.metrics().agg(
        *(final_agg(name).alias(name) for name, (_, final_agg) in metrics.items())
    )


def resent_record_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate producer retries across a restart, keeping the first copy of each record to arrive."""
    job = DeduplicationJob(create_run_folder(spark, "resend-filter"))
    job.run_after_each(replay_table(spark, sf_dir, "input_records", restarts=1))
    return job.results().select(
        *POSITION, *KEY_AND_VALUE, unix_millis("created_at").alias("created_ms")
    )


def topic_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the topics in a dump with their partition counts, sizes and time ranges."""
    return profiles.summarize_topics(read_table(spark, sf_dir, "wire_records"))


def partition_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the record, byte and key counts of each input partition, along with its most frequent key."""
    return profiles.summarize_partitions(read_table(spark, sf_dir, "input_records"))


def group_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the input topic per non-null key, including each key's latest value."""
    return profiles.summarize_keys(read_table(spark, sf_dir, "input_records"))


def header_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the input headers, showing which are duplicated or have values that are not valid UTF-8."""
    return profiles.summarize_headers(read_table(spark, sf_dir, "input_records"))
