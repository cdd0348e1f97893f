"""Jobs that raise tickets and alerts based on each category's error frequency."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from weirline.operators.alerts import detect_spikes
from weirline.operators.payloads import select_categorized, digested
from weirline.records import ARRIVAL_ORDER
from weirline.sources.folders import create_run_folder
from weirline.sources.replay import replay_table
from weirline.sources.tables import read_table
from weirline.streaming.timers import TICKET_PERIOD_MS, SilenceJob, TicketJob
from weirline.streaming.wall_clock import (
    TimerResult,
    WallClockJob,
    make_count_updater,
    raise_tickets,
)


def timer_tickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit each category's count as a ticket every 5 s of recorded arrival time, across a restart."""
    job = TicketJob(create_run_folder(spark, "tickets"))
    job.run_after_each(
        replay_table(spark, sf_dir, "input_records", digested, restarts=1)
    )
    return job.results()


def live_timer_tickets(
    spark: SparkSession, sf_dir: str, *, period_ms: int = TICKET_PERIOD_MS
) -> DataFrame:
    """Emit each category's count as a ticket on a 5 s wall-clock timer that fires during and after ingestion.

    The run ends once every count has been emitted as a ticket.
    """
    job = WallClockJob(
        create_run_folder(spark, "live-tickets"),
        make_count_updater(["category"]),
        raise_tickets,
        period_ms,
    )
    job.run_until_idle(_replay_categories(spark, sf_dir))
    return job.results().select("category", "fired_ms", "cnt")


def custom_timer_action(
    spark: SparkSession, sf_dir: str, *, period_ms: int = TICKET_PERIOD_MS
) -> DataFrame:
    """Snapshot each partition's category counts using a custom callback on a 5 s wall-clock timer.

    The run ends two timer firings after the last record and returns a summary of the snapshots written.
    """

    def take_snapshot(fired_ms: int, store: DataFrame) -> TimerResult:
        return TimerResult(output=store, store=store)

    keys = ["partition_id", "category"]
    job = WallClockJob(
        create_run_folder(spark, "count-snapshots"),
        make_count_updater(keys),
        take_snapshot,
        period_ms,
    )
    job.run_until_idle(_replay_categories(spark, sf_dir), firings=2)
    snapshots = job.results().groupBy(*keys)
    return snapshots.agg(
        max_by("cnt", "fired_ms").alias("cnt"),
        count("*").alias("snapshot_count"),
        F.min("fired_ms").alias("first_fired_ms"),
        F.max("fired_ms").alias("last_fired_ms"),
    )


def silent_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one alert each time a category is inactive for more than a minute."""
    job = SilenceJob(create_run_folder(spark, "silences"))
    job.run_after_each(replay_table(spark, sf_dir, "input_records", digested))
    return job.results()


def count_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag minutes where a category's count is over three standard deviations above its trailing 30-minute mean."""
    records = read_table(spark, sf_dir, "input_records")
    return detect_spikes(
        select_categorized(records, *ARRIVAL_ORDER).distinct(),
        records.agg(F.min("arrived_at")).scalar(),
    )


def _replay_categories(spark: SparkSession, sf_dir: str) -> Iterator[DataFrame]:
    return replay_table(
        spark,
        sf_dir,
        "input_records",
        lambda df: select_categorized(df, *ARRIVAL_ORDER),
        restarts=1,
    )
