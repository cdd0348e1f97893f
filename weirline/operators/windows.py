"""Tumbling window counts based on stream time, which is updated for every record.

*Stream time* is the maximum event time seen so far, in arrival order. Spark's watermark is
global to the query and advances only between micro-batches, so the records it drops depend on
batch boundaries. Stream time is exact, and can be tracked per category.

Operators that accept previous state resume from it, so a static table is handled as a single-batch stream.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    lit,
    map_from_arrays,
    min_by,
    struct,
    unix_millis,
)

from weirline.functions.text import murmur2
from weirline.functions.times import SECOND_MS, floor_to, window_start_ms
from weirline.plans.ordering import Ordering, offset_order
from weirline.plans.scans import with_row_numbers, with_running_aggregates
from weirline.plans.shapes import cut_lineage, union_optional, with_column_computed_once
from weirline.records import ARRIVAL_ORDER

WINDOW_KEY = ("category", "window_start_ms")
HOLD_MS = 4 * SECOND_MS

# Log format for an emitted count: category, window start, window end and count.
COUNT_LOG_FORMAT = "********* %s: %d - %d: %d"


@dataclass(frozen=True)
class Windows:
    """Half-open, epoch-aligned windows that close ``grace_ms`` of stream time after their end.

    Stream time is tracked per category, or globally if ``shared_clock`` is set. With ``partitions``, it is
    tracked per ``new_partition``: the partition a category hashes to when re-keyed into a topic of that size.
    """

    size_ms: int = 4 * SECOND_MS
    grace_ms: int = 0
    shared_clock: bool = False
    partitions: int | None = None

    def __post_init__(self):
        if self.size_ms <= 0 or self.grace_ms < 0:
            raise ValueError(
                "a window needs a positive size and a grace period of zero or more"
            )
        if self.partitions is not None and (self.partitions <= 0 or self.shared_clock):
            raise ValueError(
                "clocks per partition need a positive number of partitions, and exclude a shared clock"
            )

    @property
    def clock_scope(self) -> list[str]:
        """The key columns that stream time is tracked by."""
        return (
            []
            if self.shared_clock
            else ["new_partition" if self.partitions else "category"]
        )

    def with_clock_scope(self, rows: DataFrame) -> DataFrame:
        """Add any missing ``clock_scope`` column, derived from ``category``."""
        if self.partitions is None or "new_partition" in rows.columns:
            return rows
        return with_column_computed_once(
            rows,
            "new_partition",
            murmur2(col("category")).bitwiseAND(0x7FFFFFFF) % self.partitions,
        )

    @property
    def lifetime_ms(self) -> int:
        """The time from a window's start until it closes, including the grace period."""
        return self.size_ms + self.grace_ms

    def start(self) -> Column:
        """Return the ``window_start_ms`` of a record."""
        return window_start_ms("created_at", self.size_ms).alias("window_start_ms")

    def end(self) -> Column:
        """Return ``window_end_ms``, derived from the row's window start."""
        return (col("window_start_ms") + self.size_ms).alias("window_end_ms")

    def closes_at(self) -> Column:
        """Return the stream time at which the row's window closes."""
        return col("window_start_ms") + self.lifetime_ms

    def is_closed(self) -> Column:
        """Return whether the row's window is closed at its ``stream_time_ms``, which makes the record late."""
        return self.closes_at() <= col("stream_time_ms")


def count_windows(records: DataFrame, windows: Windows) -> DataFrame:
    """Count records per category and window, including late records."""
    return records.groupBy("category", windows.start()).agg(count("*").alias("cnt"))


def backfill_counts(records: DataFrame, windows: Windows) -> DataFrame:
    """Count records in the windows closed by the end of a bounded input. Order is ignored, so none are late."""
    counts = records.groupBy("category", windows.start()).agg(
        count("*").alias("cnt"), F.max("created_at").alias("created_at")
    )
    counts = cut_lineage(counts)
    closed = join_stream_times(
        counts, get_final_stream_times(counts, windows), windows
    ).filter(windows.is_closed())
    return closed.select(*WINDOW_KEY, windows.end(), "cnt")


def interleave_partitions(records: DataFrame) -> DataFrame:
    """Overwrite ``arrived_at`` so that records fetched together follow a consumer's processing order.

    Each partition stays in offset order, and the one furthest behind in event time is consumed next.
    """
    partition_keys = [
        name for name in ("topic", "partition_id") if name in records.columns
    ]
    return with_running_aggregates(
        records,
        partition_keys,
        offset_order(),
        {"arrived_at": (F.max, col("created_at"))},
    )


def with_stream_time(
    records: DataFrame,
    windows: Windows,
    order: Ordering,
    previous_times: DataFrame | None = None,
) -> DataFrame:
    """Add ``created_ms``, ``window_start_ms``, and the stream times before and after each record.

    These are ``prior_time_ms`` and ``stream_time_ms``. ``previous_times`` comes from :func:`get_final_stream_times`.
    """
    created_ms = col("created_ms")
    windowed = records.select(
        "*", unix_millis("created_at").alias("created_ms"), windows.start()
    )
    windowed = windows.with_clock_scope(windowed)
    initial_state = (
        None
        if previous_times is None
        else previous_times.withColumnRenamed("stream_time_ms", "prior_time_ms")
    )
    timed_records = with_running_aggregates(
        windowed,
        windows.clock_scope,
        order,
        {"prior_time_ms": (F.max, created_ms)},
        exclusive=True,
        start=initial_state,
    )
    return timed_records.withColumn(
        "stream_time_ms", greatest("prior_time_ms", created_ms)
    )


def get_final_stream_times(
    records: DataFrame, windows: Windows, previous_times: DataFrame | None = None
) -> DataFrame:
    """Return the ``stream_time_ms`` of each clock scope after all records are processed."""
    event_time = unix_millis("created_at").alias("stream_time_ms")
    times = windows.with_clock_scope(records).select(*windows.clock_scope, event_time)
    return (
        union_optional(times, previous_times)
        .groupBy(*windows.clock_scope)
        .agg(F.max("stream_time_ms").alias("stream_time_ms"))
    )


def join_stream_times(
    rows: DataFrame, stream_times: DataFrame, windows: Windows
) -> DataFrame:
    """Add the ``stream_time_ms`` of each row's clock scope."""
    if windows.shared_clock:
        return rows.withColumn("stream_time_ms", stream_times.scalar())
    return windows.with_clock_scope(rows).join(stream_times, windows.clock_scope)


def count_on_time(
    timed_records: DataFrame, windows: Windows, previous_counts: DataFrame | None = None
) -> DataFrame:
    """Count on-time records (``cnt``) per category and window, with the first arrival's event time (``first_ms``)."""
    counts = (
        timed_records.filter(~windows.is_closed())
        .groupBy(*WINDOW_KEY)
        .agg(
            count("*").alias("cnt"),
            min_by("created_ms", struct(*ARRIVAL_ORDER)).alias("first_ms"),
        )
    )
    if previous_counts is None:
        return counts
    return (
        union_optional(
            counts, previous_counts.withColumnRenamed("first_ms", "earlier_ms")
        )
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum("cnt").alias("cnt"),
            coalesce(F.max("earlier_ms"), F.max("first_ms")).alias("first_ms"),
        )
    )


def count_on_time_and_late(timed_records: DataFrame, windows: Windows) -> DataFrame:
    """Count on-time (``cnt``) and late (``late_cnt``) records per category and window."""
    is_late = windows.is_closed()
    return timed_records.groupBy(*WINDOW_KEY).agg(
        count_if(~is_late).alias("cnt"), count_if(is_late).alias("late_cnt")
    )


def with_time_reached(
    rows: DataFrame,
    timed_records: DataFrame,
    windows: Windows,
    deadline: Column,
    name: str,
    *,
    ahead: bool = False
) -> DataFrame:
    """Add the first stream time in ``timed_records`` at or after ``deadline``, or null. Both inputs are read twice.

    Set ``ahead`` if ``deadline`` is always later than the stream time before ``timed_records``. Only records that
    advance stream time can then reach it, and their times are unique, so no shuffle is needed to deduplicate them.
    """
    scope = windows.clock_scope
    reached_time = col("stream_time_ms").alias("_reached")
    if ahead:
        times = timed_records.filter(
            ~col("stream_time_ms").eqNullSafe(col("prior_time_ms"))
        ).select(*scope, reached_time)
    else:
        times = timed_records.select(*scope, reached_time).distinct()
    timeline = union_optional(
        windows.with_clock_scope(rows).withColumn("_due", deadline),
        times.withColumn("_due", col("_reached")),
    )
    descending_order = Ordering(("_due", "_is_time"), descending=True)
    timeline = timeline.withColumn("_is_time", col("_reached").isNotNull())
    matched = with_running_aggregates(
        timeline, scope, descending_order, {name: (F.min, col("_reached"))}
    )
    return matched.filter(~col("_is_time")).drop("_due", "_reached", "_is_time")


def with_closing_time(
    counts: DataFrame, timed_records: DataFrame, windows: Windows
) -> DataFrame:
    """Add ``closed_at_ms``, the stream time that closed each window; null while it is open."""
    # Between two closing deadlines, only the earliest stream time can close a window.
    interval_start = floor_to(col("stream_time_ms") - windows.grace_ms, windows.size_ms)
    closing_times = timed_records.groupBy(*windows.clock_scope, interval_start).agg(
        F.min("stream_time_ms").alias("stream_time_ms")
    )
    return with_time_reached(
        counts, closing_times, windows, windows.closes_at(), "closed_at_ms"
    )


def count_changes(
    timed_records: DataFrame,
    windows: Windows,
    order: Ordering,
    previous_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the on-time records, each with ``cnt``, its window's running count including that record."""
    return with_row_numbers(
        timed_records.filter(~windows.is_closed()),
        WINDOW_KEY,
        order,
        "cnt",
        start=previous_counts,
    )


def count_log_line() -> Column:
    """Format an emitted count as a ``log_line`` column."""
    return format_string(COUNT_LOG_FORMAT, *WINDOW_KEY, "window_end_ms", "cnt").alias(
        "log_line"
    )


def compare_grace_periods(
    timed_records: DataFrame, windows: Windows, grace_seconds: Sequence[int]
) -> DataFrame:
    """Count dropped records and affected windows per category and candidate grace period."""
    lateness_ms = col("stream_time_ms") - col("window_start_ms") - windows.size_ms
    per_window = timed_records.groupBy(*WINDOW_KEY).agg(
        count("*").alias("records"),
        array(
            *(count_if(lateness_ms >= seconds * SECOND_MS) for seconds in grace_seconds)
        ).alias("drops"),
    )
    candidates = explode(map_from_arrays(lit(list(grace_seconds)), "drops")).alias(
        "grace_seconds", "dropped"
    )
    return (
        per_window.select("category", "records", candidates)
        .groupBy("category", "grace_seconds")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("dropped").alias("dropped_count"),
            count_if(col("dropped") > 0).alias("affected_windows"),
        )
    )
