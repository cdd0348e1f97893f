"""A common interface for Kafka topics and file-backed topics."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from weirline.functions.text import decode_utf8
from weirline.plans.shapes import union_optional
from weirline.records import HEADERS_TYPE, PER_FETCH, RECORD_SCHEMA
from weirline.sources.folders import Folder
from weirline.sources.journal import Journal

StartingOffsets = Literal["earliest", "latest"]


class Topics(Protocol):
    """Interface for reading and writing named topics."""

    def subscribe(
        self, names: Sequence[str], group: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        """Return a single stream of the topics' records. ``start`` applies only to the first read by ``group``."""

    def send(self, records: DataFrame) -> None:
        """Write each record, including headers, to the topic specified in its ``topic`` column."""


class KafkaTopics:
    """Kafka topics accessed through Spark's ``spark-sql-kafka`` connector.

    Offsets are stored in the consuming job's checkpoint. Delivery is at-least-once because the
    connector does not support transactions: a retried batch is sent again.
    """

    connector = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {
            "kafka.bootstrap.servers": servers,
            "includeHeaders": "true",
            **(options or {}),
        }

    def subscribe(
        self, names: Sequence[str], group: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        reader = self.spark.readStream.format(self.connector).options(**self.options)
        return from_kafka_rows(
            reader.load(
                subscribe=",".join(names), startingOffsets=start, groupIdPrefix=group
            )
        )

    def send(self, records: DataFrame) -> None:
        to_kafka_rows(records).write.format(self.connector).options(
            **self.options
        ).mode("append").save()


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to records, using the micro-batch timestamp as the arrival time."""
    return df.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("created_at"),
        current_timestamp().alias("arrived_at", metadata={PER_FETCH: True}),
        decode_utf8(col("key")).alias("record_key"),
        decode_utf8(col("value")).alias("record_value"),
        col("headers").cast(HEADERS_TYPE),
        "topic",
    )


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema."""
    return records.select(
        "topic",
        col("record_key").cast("binary").alias("key"),
        col("record_value").cast("binary").alias("value"),
        col("headers").cast("array<struct<key: string, value: binary>>"),
    )


class FolderTopics:
    """Topics stored in a single Parquet table, partitioned by topic and created on first use.

    Each send is atomic across topics. Records retain their supplied partition and offset,
    and missing ``schema`` columns are filled with nulls.
    """

    def __init__(self, folder: Folder, schema: str = RECORD_SCHEMA):
        self.folder = folder
        self.journal = Journal(folder / "log")
        empty_df = folder.spark.range(0).select(
            lit(None).cast(f"struct<{schema}, topic string>").alias("record")
        )
        self.no_records = empty_df.select("record.*")
        self.columns = self.no_records.columns
        self.journal.open_with("records", self.no_records, ["topic"])

    def subscribe(
        self, names: Sequence[str], group: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        streams = (
            self.journal.stream("records", topic=name).withColumn("topic", lit(name))
            for name in names
        )
        records = reduce(DataFrame.unionByName, streams)
        group_journal = Journal(self.folder / "groups" / group)
        backlog = self.read().filter(
            lit(start == "latest") & col("topic").isin(list(names))
        )
        group_journal.open_with(
            "skips",
            backlog.groupBy("topic", "partition_id").agg(
                F.max("record_offset").alias("skipped")
            ),
        )
        is_after_backlog = col("skipped").isNull() | (
            col("record_offset") > col("skipped")
        )
        joined_df = records.join(
            group_journal.read("skips"), ["topic", "partition_id"], "left"
        )
        return joined_df.filter(is_after_backlog).select(self.columns)

    def send(self, records: DataFrame) -> None:
        with self.journal.commit() as commit:
            commit.append(
                "records",
                union_optional(records, self.no_records.limit(0)).select(self.columns),
                ["topic"],
            )

    def read(self, *names: str) -> DataFrame:
        """Read all records sent to the given topics, or to all topics if none are specified."""
        records = self.journal.read("records")
        return records.filter(col("topic").isin(*names)) if names else records
