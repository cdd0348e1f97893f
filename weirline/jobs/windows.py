"""Jobs that count records per category and 4-second window, with late data handling and suppression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirline.functions.text import add_prefix
from weirline.functions.times import HOUR_MS, SECOND_MS
from weirline.operators import windows as windowing
from weirline.operators.payloads import select_categorized, digested
from weirline.operators.publishing import to_records
from weirline.operators.windows import HOLD_MS, WINDOW_KEY, Windows
from weirline.plans.ordering import time_order
from weirline.plans.shapes import cut_lineage
from weirline.records import ARRIVAL_ORDER, POSITION
from weirline.sources.folders import create_run_folder
from weirline.sources.replay import replay_table
from weirline.sources.tables import read_table
from weirline.streaming.corrections import CorrectableCounts
from weirline.streaming.windows import (
    ClosedWindowJob,
    CountChangelogJob,
    CountTableJob,
    EarlyCountJob,
    LateRecordJob,
    SuppressedCountWithEmitTimeJob,
    SuppressedCountJob,
    WatermarkCountJob,
)

EARLY_HOLD_MS = SECOND_MS
GRACE_MS = 30 * SECOND_MS
GRACE_CANDIDATES = (0, 1, 4, 30, 300, 3600)
BACKFILL_WINDOWS = Windows(4 * HOUR_MS, shared_clock=True)


def suppressed_window_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count on-time records per category and window, suppressing each count for 4 s of stream time.

    The job is restarted midway, and its buffered windows survive the restart.
    """
    job = SuppressedCountJob(create_run_folder(spark, "suppressed-counts"))
    job.run_after_each(
        replay_table(spark, sf_dir, "input_records", digested, restarts=1)
    )
    return job.results()


def closed_window_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one final count per category and window as soon as the window closes, across a restart."""
    job = ClosedWindowJob(create_run_folder(spark, "closed-counts"))
    job.run_after_each(
        replay_table(spark, sf_dir, "input_records", digested, restarts=1)
    )
    return job.results()


def graced_window_counts(
    spark: SparkSession, sf_dir: str, *, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Emit final window counts with a grace period. Use :func:`grace_comparison` to choose one."""
    job = ClosedWindowJob(
        create_run_folder(spark, "graced-counts"), Windows(grace_ms=grace_ms)
    )
    job.run_after_each(replay_table(spark, sf_dir, "input_records", digested))
    return job.results()


def early_window_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit partial counts before a window closes, rate-limiting updates with 1 s of suppression."""
    job = EarlyCountJob(
        create_run_folder(spark, "early-counts"), Windows(), EARLY_HOLD_MS
    )
    job.run_after_each(replay_table(spark, sf_dir, "input_records", digested))
    return job.results()


def graced_early_counts(
    spark: SparkSession,
    sf_dir: str,
    *,
    grace_ms: int = GRACE_MS,
    hold_ms: int = EARLY_HOLD_MS
) -> DataFrame:
    """Emit briefly suppressed partial counts while a grace period keeps several windows open, across a restart."""
    job = EarlyCountJob(
        create_run_folder(spark, "graced-early-counts"),
        Windows(grace_ms=grace_ms),
        hold_ms,
    )
    job.run_after_each(
        replay_table(spark, sf_dir, "input_records", digested, restarts=1)
    )
    return job.results()


def partition_clock_window_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute window counts with one stream time per partition, as in a multi-partition deployment.

    Re-keying distributes categories across the same number of partitions as the input. The job is restarted midway.
    """
    num_partitions = (
        read_table(spark, sf_dir, "input_records")
        .select("partition_id")
        .distinct()
        .count()
    )
    job = SuppressedCountWithEmitTimeJob(
        create_run_folder(spark, "partition-clock-counts"),
        Windows(partitions=max(1, num_partitions)),
    )
    job.run_after_each(
        replay_table(spark, sf_dir, "input_records", digested, restarts=1)
    )
    return job.results().select(
        *WINDOW_KEY, "window_end_ms", "new_partition", "cnt", "released_at_ms"
    )


def count_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every window count update to a changelog topic, one per counted record."""
    job = CountChangelogJob(create_run_folder(spark, "count-changes"))
    job.run_after_each(replay_table(spark, sf_dir, "input_records", digested))
    return job.results()


def late_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write late records dropped by the aggregation to a side output topic, along with their lateness."""
    job = LateRecordJob(create_run_folder(spark, "late-records"))
    job.run_after_each(replay_table(spark, sf_dir, "input_records"))
    return job.results().select(
        *POSITION, "record_key", *WINDOW_KEY, "stream_time_ms", "late_by_ms"
    )


def watermark_window_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count per category and window using Spark's watermark, which avoids sorting but accepts some late records."""
    job = WatermarkCountJob(create_run_folder(spark, "watermark-counts"))
    job.run_after_each(
        replay_table(spark, sf_dir, "input_records", digested, restarts=2)
    )
    return job.results()


def resume_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update a table of window counts over three runs, each reading only new records."""
    job = CountTableJob(create_run_folder(spark, "count-table"))
    job.run_after_each(
        replay_table(spark, sf_dir, "input_records", digested, restarts=2)
    )
    return job.results()


def shared_clock_window_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute counts with a global stream time that closes and emits all windows, as with a single partition."""
    windows = Windows(shared_clock=True)
    records = cut_lineage(_with_stream_time(spark, sf_dir, windows))
    counts = cut_lineage(
        windowing.with_closing_time(
            windowing.count_on_time(records, windows), records, windows
        )
    )
    closed = counts.filter(col("closed_at_ms").isNotNull())
    result = windowing.with_time_reached(
        closed, records, windows, col("first_ms") + HOLD_MS, "released_at_ms"
    )
    return result.select(
        *WINDOW_KEY, windows.end(), "cnt", "closed_at_ms", "released_at_ms"
    )


def late_count_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the on-time counts, merge in the late records, and return old and new counts for changed windows."""
    windows = Windows()
    counts = cut_lineage(
        windowing.count_on_time_and_late(
            _with_stream_time(spark, sf_dir, windows), windows
        )
    )
    table = CorrectableCounts(create_run_folder(spark, "corrected-counts"))
    table.load(counts.filter(col("cnt") > 0))
    table.correct(counts.filter(col("late_cnt") > 0))
    corrected = table.read().filter(col("late_cnt") > 0)
    return corrected.select(
        *WINDOW_KEY,
        (col("cnt") - col("late_cnt")).alias("old_cnt"),
        "late_cnt",
        col("cnt").alias("new_cnt")
    )


def grace_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare candidate grace periods by the number of records each would drop per category."""
    windows = Windows()
    return windowing.compare_grace_periods(
        _with_stream_time(spark, sf_dir, windows), windows, GRACE_CANDIDATES
    )


def table_to_window_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode an event table as keyed JSON records and backfill counts for its closed 4-hour windows."""
    events = read_table(spark, sf_dir, "events").dropna(subset="ts")
    event_id = col("event_id").cast("string")
    key = add_prefix("k", event_id)
    message = add_prefix("message_", event_id)
    records = to_records(events, key, col("event_type"), message, col("ts"))
    return windowing.backfill_counts(
        select_categorized(records, "created_at"), BACKFILL_WINDOWS
    )


def _with_stream_time(spark: SparkSession, sf_dir: str, windows: Windows) -> DataFrame:
    records = read_table(spark, sf_dir, "input_records")
    categorized = cut_lineage(
        select_categorized(records, *ARRIVAL_ORDER, "created_at").distinct()
    )
    return windowing.with_stream_time(categorized, windows, time_order(records))
