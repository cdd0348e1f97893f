"""Wall-clock (processing-time) timers that fire whether or not input is arriving."""

import time
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from weirline.functions.times import SECOND_MS
from weirline.plans.shapes import union_optional
from weirline.sources.folders import Folder
from weirline.sources.journal import Commit
from weirline.streaming.job import RESULTS, StreamJob, finished_batches, wait_until
from weirline.streaming.timers import TICKET_PERIOD_MS

STORE_NAME = "store"
_PROGRESS_TIMESTAMP_FORMAT = "%Y-%m-%dT%H:%M:%S.%f%z"


@dataclass(frozen=True)
class TimerResult:
    """The result of a timer action: the rows to emit and the updated store."""

    output: DataFrame
    store: DataFrame


def make_count_updater(
    keys: Sequence[str],
) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """Return an ``update`` function that maintains a running record count per key in ``cnt``."""

    def update(store: DataFrame | None, records: DataFrame) -> DataFrame:
        return (
            union_optional(records.select(*keys, lit(1).alias("cnt")), store)
            .groupBy(*keys)
            .agg(F.sum("cnt").alias("cnt"))
        )

    return update


def raise_tickets(fired_ms: int, store: DataFrame) -> TimerResult:
    """Emit each count as a ticket and clear the store. For use as a timer ``action``."""
    return TimerResult(output=store, store=store.limit(0))


class WallClockJob(StreamJob):
    """Maintains a store and runs an action on it at every multiple of a wall-clock period.

    ``update(store, records)`` returns the store after a batch; the store is initially None. ``action(fired_ms, store)``
    receives the whole store, including idle partitions. Its output is appended to the results with a ``fired_ms`` column.

    A heartbeat source triggers batches even without input. The timer fires at batch boundaries and commits with
    the batch, so a long batch delays it, and periods that are missed entirely are skipped.
    """

    def __init__(
        self,
        folder: Folder,
        update: Callable[[DataFrame | None, DataFrame], DataFrame],
        action: Callable[[int, DataFrame], TimerResult],
        period_ms: int = TICKET_PERIOD_MS,
    ):
        super().__init__(folder)
        self.update = update
        self.action = action
        self.period_ms = period_ms
        self._fired_in: deque[int] = deque(maxlen=100)

    def prepare(self, records: DataFrame) -> DataFrame:
        heartbeat_df = records.sparkSession.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        return union_optional(records, heartbeat_df.filter(lit(False)).select())

    def process(self, records: DataFrame, commit: Commit) -> None:
        due_ms = int(time.time() * SECOND_MS) // self.period_ms * self.period_ms
        store = self.journal.find(STORE_NAME)
        if due_ms > commit.marks.setdefault("timer_ms", due_ms):
            timer_result = self.action(due_ms, store)
            commit.append(
                RESULTS,
                timer_result.output.withColumn("fired_ms", lit(due_ms).cast("bigint")),
            )
            store, commit.marks["timer_ms"] = timer_result.store, due_ms
            self._fired_in.append(commit.marks["batch"])
        commit.replace(STORE_NAME, self.update(store, records))

    def run_until_idle(self, deliveries: Iterable[DataFrame], firings: int = 1) -> None:
        """Run while ``deliveries`` populates a topic, then stop once the timer fires ``firings`` times with no input left."""
        query = None
        try:
            for topic_df in deliveries:
                delivered_at = datetime.now(timezone.utc)
                query = query or self.start(topic_df, self.period_ms)
                wait_until(
                    query, partial(_get_batch_progress_since, query, delivered_at)
                )
            wait_until(
                query,
                lambda: sum(
                    map(
                        self._fired_idle, _get_batch_progress_since(query, delivered_at)
                    )
                )
                >= firings,
            )
        finally:
            if query is not None:
                query.stop()

    def _fired_idle(self, progress: StreamingQueryProgress) -> bool:
        """Return whether the timer fired in this batch and no source advanced except the heartbeat (the last source)."""
        return progress.batchId in self._fired_in and all(
            source.startOffset == source.endOffset for source in progress.sources[:-1]
        )


def _get_batch_progress_since(
    query: StreamingQuery, moment: datetime
) -> list[StreamingQueryProgress]:
    """Return the progress reports of completed batches that were triggered after ``moment``."""
    return [
        progress
        for progress in finished_batches(query)
        if datetime.strptime(progress.timestamp, _PROGRESS_TIMESTAMP_FORMAT) > moment
    ]
