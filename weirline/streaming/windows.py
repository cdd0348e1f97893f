"""Streaming jobs that count records per category and window.

Jobs based on stream time process batches as delivered and only sort within each batch, so their
input must be in arrival order. Results are then independent of batch boundaries.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    timestamp_millis,
    unix_millis,
)

from weirline.functions.times import DAY_MS
from weirline.operators import holds
from weirline.operators import windows as windowing
from weirline.operators.payloads import select_categorized, with_category
from weirline.operators.transforms import select_with_identity
from weirline.operators.windows import HOLD_MS, WINDOW_KEY, Windows
from weirline.plans.ordering import Ordering, offset_order, time_order
from weirline.plans.shapes import cut_lineage
from weirline.records import PER_FETCH, POSITION, get_extra_identity_columns
from weirline.sources.folders import Folder
from weirline.sources.journal import Commit
from weirline.streaming.job import RESULTS, StreamJob
from weirline.streaming.quarantine import CategoryJob
from weirline.streaming.state import create_aggregating_store

OPEN_WINDOWS_STORE_NAME = "open_windows"
# Milliseconds from 0001-01-01T00:00:00 to the Unix epoch.
MS_BEFORE_EPOCH = 719_162 * DAY_MS


@dataclass(frozen=True)
class TimedBatch:
    """A batch's records annotated with stream time, their ordering, and the final stream times."""

    records: DataFrame
    order: Ordering
    clocks: DataFrame


class StreamTimeJob(CategoryJob):
    """Base job that tracks stream time across batches. Subclasses decide what to emit."""

    def __init__(
        self, folder: Folder, windows: Windows = Windows(), *, strict: bool = False
    ):
        super().__init__(folder, strict=strict)
        self.windows = windows

    def process_checked(self, records: DataFrame, commit: Commit) -> None:
        categorized = records.filter(col("category").isNotNull()).drop("malformed")
        if categorized.schema["arrived_at"].metadata.get(PER_FETCH):
            categorized = commit.share(windowing.interleave_partitions(categorized))
        previous_times = self.journal.find("clocks")
        order = time_order(categorized)
        final_times = windowing.get_final_stream_times(
            categorized, self.windows, previous_times
        )
        commit.replace("clocks", final_times)
        self.emit(
            TimedBatch(
                windowing.with_stream_time(
                    categorized, self.windows, order, previous_times
                ),
                order,
                final_times,
            ),
            commit,
        )

    def emit(self, batch: TimedBatch, commit: Commit) -> None:
        raise NotImplementedError


class ClosedWindowJob(StreamTimeJob):
    """Emits each window's count once, when stream time closes the window."""

    def emit(self, batch: TimedBatch, commit: Commit) -> None:
        timed_records = commit.share(batch.records)
        counts = windowing.count_on_time(
            timed_records, self.windows, self.journal.find(OPEN_WINDOWS_STORE_NAME)
        )
        counts = commit.share(
            windowing.with_closing_time(counts, timed_records, self.windows)
        )
        is_closed = col("closed_at_ms").isNotNull()
        commit.append(
            RESULTS,
            counts.filter(is_closed).select(
                *WINDOW_KEY, self.windows.end(), "cnt", "closed_at_ms"
            ),
        )
        commit.replace(
            OPEN_WINDOWS_STORE_NAME, counts.filter(~is_closed).drop("closed_at_ms")
        )


class SuppressedCountJob(StreamTimeJob):
    """Emits each window's count once stream time is ``hold_ms`` past the window's first record.

    ``hold_ms`` must be at least the window size plus the grace period, so the emitted count is final.
    For shorter hold periods, see :class:`EarlyCountJob`.
    """

    def __init__(
        self,
        folder: Folder,
        windows: Windows = Windows(),
        hold_ms: int = HOLD_MS,
        *,
        strict: bool = False,
    ):
        if hold_ms < windows.lifetime_ms:
            raise ValueError(
                "a hold shorter than window and grace emits partial counts; use EarlyCountJob"
            )
        super().__init__(folder, windows, strict=strict)
        self.hold_ms = hold_ms

    def emit(self, batch: TimedBatch, commit: Commit) -> None:
        counts = windowing.count_on_time(
            batch.records, self.windows, self.journal.find(OPEN_WINDOWS_STORE_NAME)
        )
        counts = commit.share(
            windowing.join_stream_times(counts, batch.clocks, self.windows)
        )
        is_due = col("first_ms") + self.hold_ms <= col("stream_time_ms")
        emitted = counts.filter(is_due).select(*WINDOW_KEY, self.windows.end(), "cnt")
        commit.append(RESULTS, emitted.select("*", windowing.count_log_line()))
        commit.replace(
            OPEN_WINDOWS_STORE_NAME, counts.filter(~is_due).drop("stream_time_ms")
        )


class SuppressedCountWithEmitTimeJob(SuppressedCountJob):
    """Emits suppressed counts, each with its clock scope and the stream time at emission."""

    derived = (*SuppressedCountJob.derived, "new_partition")

    def enrich(self, records: DataFrame) -> DataFrame:
        """Add the clock scope so it is cached with the batch, avoiding an expensive category hash on every pass."""
        return self.windows.with_clock_scope(records)

    def emit(self, batch: TimedBatch, commit: Commit) -> None:
        timed_records = commit.share(batch.records.drop("created_at", "record_value"))
        counts = windowing.count_on_time(
            timed_records, self.windows, self.journal.find(OPEN_WINDOWS_STORE_NAME)
        )
        pending_counts = cut_lineage(self.windows.with_clock_scope(counts))
        # The window was open at its first record and the hold covers its lifetime, so stream time had not yet reached this.
        due_ms = col("first_ms") + self.hold_ms
        counts = cut_lineage(
            windowing.with_time_reached(
                pending_counts,
                timed_records,
                self.windows,
                due_ms,
                "released_at_ms",
                ahead=True,
            )
        )
        is_released = col("released_at_ms").isNotNull()
        commit.append(
            RESULTS,
            counts.filter(is_released).select("*", self.windows.end()).drop("first_ms"),
        )
        commit.replace(
            OPEN_WINDOWS_STORE_NAME, counts.filter(~is_released).drop("released_at_ms")
        )


class EarlyCountJob(StreamTimeJob):
    """Emits a window's current count each time its hold period expires. Supports any ``hold_ms``."""

    def __init__(
        self, folder: Folder, windows: Windows, hold_ms: int, *, strict: bool = False
    ):
        super().__init__(folder, windows, strict=strict)
        self.hold_ms = hold_ms

    def emit(self, batch: TimedBatch, commit: Commit) -> None:
        timed_records = commit.share(batch.records)
        previous_state = self.journal.find(OPEN_WINDOWS_STORE_NAME)
        changes = windowing.count_changes(
            timed_records, self.windows, batch.order, previous_state
        )
        resolved = commit.share(
            holds.resolve_holds(
                changes, batch.clocks, self.windows, self.hold_ms, previous_state
            )
        )
        is_open_or_pending = ~self.windows.is_closed() | col("due_ms").isNotNull()
        commit.append(
            RESULTS, holds.get_emitted_counts(resolved, timed_records, self.windows)
        )
        commit.replace(
            OPEN_WINDOWS_STORE_NAME,
            resolved.filter(is_open_or_pending).select(*WINDOW_KEY, "cnt", "due_ms"),
        )


class CountChangelogJob(StreamTimeJob):
    """Emits a window's updated count after every on-time record."""

    def emit(self, batch: TimedBatch, commit: Commit) -> None:
        timed_records = commit.share(batch.records)
        previous_state = self.journal.find(OPEN_WINDOWS_STORE_NAME)
        changes = windowing.count_changes(
            timed_records, self.windows, batch.order, previous_state
        )
        counts = windowing.join_stream_times(
            windowing.count_on_time(timed_records, self.windows, previous_state),
            batch.clocks,
            self.windows,
        )
        commit.append(
            RESULTS, changes.select(*POSITION, *WINDOW_KEY, self.windows.end(), "cnt")
        )
        commit.replace(
            OPEN_WINDOWS_STORE_NAME,
            counts.filter(~self.windows.is_closed()).drop("stream_time_ms"),
        )


class LateRecordJob(StreamTimeJob):
    """Emits the original records that arrived after their window closed, along with their lateness."""

    def prepare(self, records: DataFrame) -> DataFrame:
        return with_category(records)

    def emit(self, batch: TimedBatch, commit: Commit) -> None:
        late_records = batch.records.filter(self.windows.is_closed()).drop(
            "created_ms", "prior_time_ms"
        )
        commit.append(
            RESULTS,
            late_records.withColumn(
                "late_by_ms", col("stream_time_ms") - self.windows.closes_at()
            ),
        )


class WatermarkCountJob(StreamJob):
    """Emits each window's count when Spark's watermark closes the window and evicts its state.

    The watermark is shared by all categories and only advances between batches. This job counts
    every record that stream time would accept plus some late ones, but requires no sorting.
    """

    drops_copies = False

    def __init__(self, folder: Folder, windows: Windows = Windows()):
        super().__init__(folder)
        self.windows = windows
        # Spark's watermark starts at the epoch, so shift all timestamps past it by a multiple of the window size.
        self.shift_ms = (MS_BEFORE_EPOCH // windows.size_ms + 1) * windows.size_ms

    def prepare(self, records: DataFrame) -> DataFrame:
        window = F.window("shifted_at", f"{self.windows.size_ms} milliseconds")
        # State is a set of offsets per block, which deduplicates records and spreads a hot window across tasks.
        return (
            offset_order()
            .with_block(select_categorized(records, *POSITION, "created_at"))
            .withColumn(
                "shifted_at",
                timestamp_millis(unix_millis("created_at") + self.shift_ms),
            )
            .withWatermark("shifted_at", f"{self.windows.grace_ms} milliseconds")
            .groupBy(
                "category",
                window,
                "partition_id",
                "block",
                *get_extra_identity_columns(records.columns),
            )
            .agg(array_size(collect_set("record_offset")).alias("cnt"))
        )

    def process(self, records: DataFrame, commit: Commit) -> None:
        window_start = (unix_millis("window.start") - self.shift_ms).alias(
            "window_start_ms"
        )
        counts = records.groupBy("category", window_start).agg(
            F.sum("cnt").alias("cnt")
        )
        commit.append(RESULTS, counts.select(*WINDOW_KEY, self.windows.end(), "cnt"))


class CountTableJob(StreamJob):
    """Maintains a table of counts for windows that never close. Input may arrive in any order."""

    COUNTS = create_aggregating_store("counts", WINDOW_KEY, F.max)

    def __init__(self, folder: Folder, windows: Windows = Windows()):
        super().__init__(folder)
        self.windows = windows

    def prepare(self, records: DataFrame) -> DataFrame:
        return select_categorized(records, *POSITION, "created_at")

    def process(self, records: DataFrame, commit: Commit) -> None:
        updated_counts = windowing.count_windows(records, self.windows)
        if (
            stored_counts := self.COUNTS.lookup(
                self.journal, records.select("category", self.windows.start())
            )
        ) is not None:
            joined = updated_counts.join(
                stored_counts.withColumnRenamed("cnt", "stored"),
                list(WINDOW_KEY),
                "left",
            )
            updated_counts = joined.select(
                *WINDOW_KEY, (col("cnt") + coalesce("stored", lit(0))).alias("cnt")
            )
        self.COUNTS.upsert(commit, updated_counts)

    def results(self) -> DataFrame:
        """Return the current count for every window."""
        return self.COUNTS.read(self.journal).select(
            *WINDOW_KEY, self.windows.end(), "cnt"
        )


class KeyCountJob(CountTableJob):
    """Maintains a table of window counts by current record key, ignoring values. Null keys are dropped."""

    def prepare(self, records: DataFrame) -> DataFrame:
        keyed_records = records.filter(col("record_key").isNotNull())
        return select_with_identity(
            keyed_records, *POSITION, "created_at", col("record_key").alias("category")
        )

    def results(self) -> DataFrame:
        return super().results().withColumnRenamed("category", "record_key")
