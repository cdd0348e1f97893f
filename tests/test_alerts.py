"""Test timer-driven tickets, inactivity alerts and spike detection."""

import time
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.comparison import assert_matches_sql
from tests.helpers import FileBackedTopic, record, make_payload, rows, split
from tests.models import category_of, in_arrival_order, load_records
from weirline.jobs import alerts_sql
from weirline.jobs.alerts import custom_timer_action, live_timer_tickets
from weirline.operators.alerts import detect_spikes
from weirline.streaming.timers import SilenceJob, TicketJob
from weirline.streaming.wall_clock import (
    TimerResult,
    WallClockJob,
    make_count_updater,
    raise_tickets,
)


def make_arrival_records(*seconds_and_categories) -> list:
    return [
        record(offset, value=make_payload(category), arrived=seconds)
        for offset, (seconds, category) in enumerate(seconds_and_categories)
    ]


@pytest.mark.parametrize(
    "job, sql", [(TicketJob, "TIMER_TICKETS"), (SilenceJob, "SILENT_CATEGORIES")]
)
def test_timer_state_persists_across_batches_including_empty_ones(
    folder, odd_dir, job, sql
):
    first_batch, *remaining_batches = split(in_arrival_order(load_records(odd_dir)), 4)
    result_df = (
        FileBackedTopic(folder)
        .run(job(folder), first_batch, first_batch, *remaining_batches)
        .results()
    )
    assert_matches_sql(result_df, getattr(alerts_sql, sql), odd_dir)


def test_record_arriving_at_firing_time_counts_towards_next_ticket(folder):
    job = FileBackedTopic(folder).run(
        TicketJob(folder),
        make_arrival_records((4.999, "a"), (5, "a"), (10, None), (10, "a")),
    )
    assert rows(job.results()) == Counter([("a", 5_000, 1), ("a", 10_000, 1)])


def test_gap_of_exactly_one_minute_does_not_trigger_inactivity_alert(folder):
    job = FileBackedTopic(folder).run(
        SilenceJob(folder),
        make_arrival_records((0, "a"), (60, "a"), (120.001, "a"), (180.001, None)),
    )
    assert rows(job.results()) == {("a", 60_000, 120_000): 1}


def test_wall_clock_tickets_count_every_record_once(spark, odd_dir):
    started_ms = time.time() * 1_000
    tickets = live_timer_tickets(spark, odd_dir).collect()
    expected = Counter(map(category_of, in_arrival_order(load_records(odd_dir))))
    del expected[None]
    assert (
        Counter(ticket.category for ticket in tickets for _ in range(ticket.cnt))
        == expected
    )
    assert all(
        started_ms < ticket.fired_ms <= time.time() * 1_000 for ticket in tickets
    )
    assert all(ticket.fired_ms % 5_000 == 0 for ticket in tickets)
    assert len({ticket.fired_ms for ticket in tickets}) > 1


def test_final_snapshot_has_complete_counts_for_every_partition(spark, odd_dir):
    records = in_arrival_order(load_records(odd_dir))
    expected = Counter(
        (r.partition_id, category_of(r)) for r in records if category_of(r) is not None
    )
    actual = custom_timer_action(spark, odd_dir, period_ms=500).collect()
    assert {row[:2]: row.cnt for row in actual} == expected
    assert all(
        2 <= row.snapshot_count <= 2 + (row.last_fired_ms - row.first_fired_ms) / 500
        for row in actual
    )
    assert (
        len({row.last_fired_ms for row in actual}) == 1
        and max(row.snapshot_count for row in actual) > 2
    )


def test_count_at_threshold_is_not_a_spike(spark):
    # Fifteen minutes with count 4 and fifteen with count 0 give mean 2 and stddev 2, so the threshold is 8.
    counts = [
        (category, minute, 4) for category in ("on", "above") for minute in range(15)
    ] + [("on", 30, 8), ("above", 30, 9)]
    minutes_df = spark.createDataFrame(
        [row[:2] for row in counts for _ in range(row[2])],
        "category string, minute long",
    )
    records_df = minutes_df.withColumn(
        "arrived_at", timestamp_seconds(col("minute") * 60)
    )
    assert rows(detect_spikes(records_df, timestamp_seconds(lit(59)))) == {
        ("above", 1_800_000, 9, 2.0, 2.0): 1
    }


def test_wall_clock_tickets_resume_after_restart_and_idle_run_terminates(folder):
    topic = FileBackedTopic(folder)
    for offsets in ([0, 1], [1, 2, 3, 4], []):
        job = WallClockJob(
            folder, make_count_updater(["record_key"]), raise_tickets, period_ms=300
        )
        job.run_until_idle([topic.deliver([record(offset, "a") for offset in offsets])])
    assert rows(job.results(), "record_key", "cnt") == Counter([("a", 2), ("a", 3)])


def test_timer_action_receives_firing_time_and_can_update_state(folder):
    def double_counts(fired_ms, store):
        return TimerResult(
            store.withColumn("told_ms", lit(fired_ms)),
            store.withColumn("cnt", 2 * col("cnt")),
        )

    job = WallClockJob(
        folder, make_count_updater(["record_key"]), double_counts, period_ms=300
    )
    job.run_until_idle([FileBackedTopic(folder).deliver([record(0)])], firings=3)
    firings = job.results().orderBy("fired_ms").collect()
    assert [row.cnt for row in firings[:3]] == [1, 2, 4] and all(
        row.told_ms == row.fired_ms for row in firings
    )
