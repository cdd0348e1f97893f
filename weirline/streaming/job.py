"""Base class for streaming jobs: deduplicate each micro-batch, process it and commit it exactly once."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weirline.records import get_extra_identity_columns
from weirline.session import defaulting, is_local
from weirline.sources.folders import Folder
from weirline.sources.journal import Commit, Journal
from weirline.stops import reporting_stops
from weirline.streaming.redelivery import deduplicate_batch

STREAM_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
POLL_SECONDS = 0.1
RESULTS = "results"

Stage = Callable[[DataFrame], DataFrame]


class StreamJob:
    """A streaming job that commits its outputs, state and input position atomically.

    Spark's checkpoint determines which records form each micro-batch, and the journal commits each batch
    with its ID. After a crash, Spark replays the last batch: it is skipped if already committed,
    and otherwise reprocessed from the previous batch's state.

    State is stored in regular tables, and :meth:`process` is regular DataFrame code. Unlike Spark's keyed
    state, this allows sorting and distributing a hot key across many tasks.
    """

    drops_copies = True
    """Whether records are deduplicated by position and ``EXTRA_IDENTITY_COLUMNS`` before :meth:`process`."""

    def __init__(self, folder: Folder):
        self.checkpoint = folder / "checkpoint"
        self.journal = Journal(folder / "tables")
        self.stages: tuple[Stage, ...] = ()

    def after(self, *stages: Stage) -> "StreamJob":
        """Add user-defined preprocessing stages, which the job applies to its input in the given order."""
        self.stages += stages
        return self

    def prepare(self, records: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before any shuffle, e.g. to parse payloads or prune columns.

        A deduplicating job fails to start if this drops an identity column.
        """
        return records

    def enrich(self, records: DataFrame) -> DataFrame:
        """Add expensive columns to a batch. Use this for transformations that do not reduce row size.

        Runs after the deduplication shuffle, so it uses all cores regardless of the source's partition count.
        """
        return records

    def process(self, records: DataFrame, commit: Commit) -> None:
        """Process the new records of one micro-batch and add the resulting writes to ``commit``."""
        raise NotImplementedError

    def results(self) -> DataFrame:
        """Return the committed results: by default, all rows appended to ``RESULTS``."""
        return self.journal.read(RESULTS)

    def run(self, records: DataFrame) -> None:
        """Process all records that have arrived since the last run, then stop."""
        with reporting_stops():
            self._start(records, availableNow=True).awaitTermination()

    def run_after_each(self, deliveries: Iterable[DataFrame]) -> None:
        """Run to completion after each delivery to a topic, as a scheduled job would."""
        for topic_df in deliveries:
            self.run(topic_df)

    def start(self, records: DataFrame, every_ms: int) -> StreamingQuery:
        """Start a background query with a processing-time trigger that fires at every multiple of ``every_ms``."""
        return self._start(records, processingTime=f"{every_ms} milliseconds")

    def follow(self, deliveries: Iterable[DataFrame], every_ms: int) -> None:
        """Run while ``deliveries`` populates a topic, waiting for one batch per delivery, and stop after the last."""
        query = None
        try:
            for batch_id, topic_df in enumerate(deliveries, self.next_batch()):
                query = query or self.start(topic_df, every_ms)
                wait_until(query, partial(finished_batches, query, batch_id))
        finally:
            if query is not None:
                query.stop()

    def next_batch(self) -> int:
        """Return the ID of the first uncommitted micro-batch."""
        return self.journal.marks().get("batch", -1) + 1

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process and commit a micro-batch, unless its ID has already been committed."""
        if batch_id < self.next_batch():
            # Spark only commits its own state stores, if the query has any, once the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.journal.commit(batch=batch_id) as commit:
            self.process(
                (
                    deduplicate_batch(batch_df, commit, self.enrich)
                    if self.drops_copies
                    else self.enrich(batch_df)
                ),
                commit,
            )

    def _start(self, records: DataFrame, **trigger_options) -> StreamingQuery:
        prepared_df = reduce(self._pass_through, (*self.stages, self.prepare), records)
        writer = prepared_df.writeStream.foreachBatch(self.handle_batch)
        return start_query(
            writer.trigger(**trigger_options), self.checkpoint, STREAM_SETTINGS
        )

    def _pass_through(self, records: DataFrame, stage: Stage) -> DataFrame:
        transformed_df = stage(records)
        missing_columns = set(get_extra_identity_columns(records.columns)) - set(
            transformed_df.columns
        )
        if missing_columns and self.drops_copies:
            raise ValueError(
                f"without {', '.join(sorted(missing_columns))}, different records would be taken for copies"
            )
        return transformed_df


def start_query(
    writer: DataStreamWriter, checkpoint: Folder, defaults: Mapping[str, str]
) -> StreamingQuery:
    """Start a streaming query from its checkpoint, using ``defaults`` for configs the session has not set."""
    spark, settings = checkpoint.spark, dict(defaults)
    if is_local(spark):
        # Spark never coalesces state store partitions, and the default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with defaulting(spark, settings):
        return writer.option("checkpointLocation", checkpoint.uri).start()


def wait_until(query: StreamingQuery, condition: Callable[[], object]) -> None:
    """Block until ``condition`` returns a truthy value. If the query fails first, raise its error."""
    with reporting_stops():
        while not condition():
            if query.awaitTermination(POLL_SECONDS):
                raise RuntimeError("the stream was stopped before its work was done")


def finished_batches(query: StreamingQuery, first: int = 0) -> list:
    """Return the recent progress reports of completed batches, starting at batch ID ``first``.

    Spark also reports progress while idle. Those reports have no ``addBatch`` duration and are excluded.
    """
    return [
        progress
        for progress in query.recentProgress
        if progress.batchId >= first and "addBatch" in progress.durationMs
    ]
