"""End-to-end message pipeline: publishing, routing, dead-letter monitoring and redrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from weirline.operators.calls import Call
from weirline.operators.dead_letters import (
    LETTER_POSITION,
    cause_lines,
    select_letters_to_redrive,
)
from weirline.operators.publishing import PARTITIONS, to_records, with_positions
from weirline.plans.ordering import Ordering, time_order
from weirline.plans.shapes import cut_lineage, union_optional
from weirline.records import INPUT_TOPIC, POSITION, RECORD_SCHEMA
from weirline.sources.folders import Folder
from weirline.sources.journal import Journal
from weirline.sources.topics import FolderTopics
from weirline.streaming.routing import RoutingJob
from weirline.streaming.topics import TransformJob

# Each published record also references its source outbox message or dead letter.
_PUBLISHED_SCHEMA = (
    f"message_id bigint, letter_partition bigint, letter_offset bigint, {RECORD_SCHEMA}"
)


class Publisher:
    """Appends outbox messages and redriven dead letters to a topic exactly once."""

    def __init__(
        self, folder: Folder, topic: str = INPUT_TOPIC, partitions: int = PARTITIONS
    ):
        self.topics = FolderTopics(folder / "topics", _PUBLISHED_SCHEMA)
        self.journal = Journal(folder / "receipts")
        self.topic = topic
        self.partitions = partitions

    def publish(self, messages: DataFrame) -> None:
        """Atomically publish messages not yet in the topic. Failures are recorded in the receipts and re-raised."""
        unsent_df = cut_lineage(
            messages.join(self.published(), "message_id", "left_anti")
        )
        if unsent_df.isEmpty():
            return
        records = to_records(
            unsent_df,
            *map(col, ("message_key", "category", "message_text", "queued_at")),
        )
        try:
            self._append(records, time_order(unsent_df, ("queued_at", "message_id")))
        except Exception as exc:
            error_message = lit(str(exc).partition("\n")[0]).alias("error_message")
            with self.journal.commit() as commit:
                commit.append("failures", unsent_df.select("message_id", error_message))
            raise

    def redrive(self, dead_letters: DataFrame) -> None:
        """Republish dead letters in arrival order, skipping any that have a later replay or were already redriven."""
        unsent_df = cut_lineage(
            select_letters_to_redrive(dead_letters).join(
                self.published(), list(LETTER_POSITION), "left_anti"
            )
        )
        if not unsent_df.isEmpty():
            self._append(
                unsent_df, time_order(unsent_df, ("arrived_at", *LETTER_POSITION))
            )

    def published(self) -> DataFrame:
        """Return all records published to the topic."""
        return self.topics.read(self.topic)

    def receipts(self) -> DataFrame:
        """Return one receipt per message and attempt, with the written position or the ``error_message``.

        Success receipts are derived from the topic itself, so a crash cannot leave a sent message without one.
        """
        sent_df = self.published().filter(col("message_id").isNotNull())
        success_receipts = sent_df.select(
            "message_id", *POSITION, lit(None).cast("string").alias("error_message")
        )
        return union_optional(success_receipts, self.journal.find("failures"))

    def _append(self, records: DataFrame, order: Ordering) -> None:
        positioned_df = with_positions(
            records, order, self.partitions, self.published()
        )
        self.topics.send(
            positioned_df.withColumns(
                {"arrived_at": current_timestamp(), "topic": lit(self.topic)}
            )
        )


class Deployment:
    """A publisher, a router and a dead-letter monitor that store all their data under one directory."""

    def __init__(self, folder: Folder, call: Call):
        self.publisher = Publisher(folder / "publisher")
        self.router = RoutingJob(folder / "router", call)
        self.monitor = TransformJob(folder / "monitor", cause_lines)

    def run(self, outbox: DataFrame) -> None:
        """Run each stage incrementally, resuming from the previous run."""
        self.router.create_topics(like=self.publisher.published())
        self.publisher.publish(outbox)
        self.router.run(
            self.publisher.topics.subscribe([INPUT_TOPIC], "router", "earliest")
        )
        self.monitor.run(self.router.dead_letters())

    def causes(self) -> DataFrame:
        """Return the failure causes found by the monitor. The result is empty until the first dead letter."""
        if self.monitor.next_batch() == 0:
            return cause_lines(self.router.results().drop("topic").limit(0))
        return self.monitor.results()
