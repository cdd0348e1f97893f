"""Tests for late records, window closing and suppression, using worked examples and a reference model."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import array_repeat, col, explode, lit, udf

from tests.comparison import fetch_sql_rows
from tests.helpers import (
    FileBackedTopic,
    create_records_df,
    record,
    make_payload,
    rows,
    split,
)
from tests.models import WindowModel, in_arrival_order, load_records, partition_for_key
from tests.odd_tables import generate_edge_case_records
from weirline.jobs import windows as jobs
from weirline.jobs.windows_sql import WATERMARK_COUNT_BOUNDS
from weirline.operators import windows as windowing
from weirline.operators.payloads import digested
from weirline.operators.transforms import flat_map_values
from weirline.operators.windows import Windows
from weirline.plans.ordering import time_order
from weirline.plans.shapes import cut_lineage
from weirline.records import ARRIVAL_ORDER, POSITION
from weirline.sources.topics import from_kafka_rows
from weirline.streaming.clusters import ClusterSizeJob
from weirline.streaming.corrections import CorrectableCounts
from weirline.streaming.windows import (
    OPEN_WINDOWS_STORE_NAME,
    ClosedWindowJob,
    CountChangelogJob,
    CountTableJob,
    EarlyCountJob,
    LateRecordJob,
    SuppressedCountWithEmitTimeJob,
    SuppressedCountJob,
    WatermarkCountJob,
)

COUNT_COLUMNS = ("category", "window_start_ms", "cnt")
RELEASE_COLUMNS = (
    "category",
    "window_start_ms",
    "window_end_ms",
    "cnt",
    "stream_time_ms",
)
WINDOW_CONFIGS = [
    Windows(),
    Windows(2_000, 2_750),
    Windows(4_000, 500, shared_clock=True),
]

# Offset 2 is out of order but on time, offset 4 is late, and offset 6 has no category.
EXAMPLE_RECORDS = [
    record(offset, value=make_payload(category), at=second)
    for offset, (category, second) in enumerate(
        [
            ("one", 101),
            ("one", 103),
            ("two", 102),
            ("one", 104),
            ("one", 103),
            ("two", 105),
            (None, 105),
            ("one", 108),
        ]
    )
]
RANDOM_RECORDS = in_arrival_order(generate_edge_case_records(random.Random(3), 700))
INPUT_BATCHES = [batch + RANDOM_RECORDS[:9] for batch in split(RANDOM_RECORDS, 3)]


def model(windows: Windows, hold_ms: int = 4_000) -> WindowModel:
    return WindowModel(
        RANDOM_RECORDS,
        windows.size_ms,
        windows.grace_ms,
        hold_ms,
        windows.shared_clock,
        windows.partitions,
    )


def test_example_windows_close_when_stream_time_reaches_window_end(folder):
    topic = FileBackedTopic(folder)
    job = ClosedWindowJob(folder, Windows(shared_clock=True))
    assert topic.run(job, EXAMPLE_RECORDS[:3]).results().isEmpty()
    assert set(
        rows(
            topic.run(job, EXAMPLE_RECORDS[3:]).results(),
            *COUNT_COLUMNS,
            "closed_at_ms",
        )
    ) == {
        ("one", 100_000, 2, 104_000),
        ("two", 100_000, 1, 104_000),
        ("one", 104_000, 1, 108_000),
        ("two", 104_000, 1, 108_000),
    }


def test_example_counts_are_suppressed_for_four_seconds_after_first_record(folder):
    topic = FileBackedTopic(folder)
    job = SuppressedCountJob(folder, Windows(shared_clock=True))
    assert rows(topic.run(job, EXAMPLE_RECORDS[:6]).results(), "log_line") == {
        ("********* one: 100000 - 104000: 2",): 1
    }
    topic.run(job, EXAMPLE_RECORDS[6:])
    assert rows(job.results(), *COUNT_COLUMNS) == Counter(
        [("one", 100_000, 2), ("two", 100_000, 1), ("one", 104_000, 1)]
    )
    assert rows(job.journal.read(OPEN_WINDOWS_STORE_NAME), *COUNT_COLUMNS) == Counter(
        [("one", 108_000, 1), ("two", 104_000, 1)]
    )


def test_example_short_suppression_emits_partial_counts(folder):
    records = [record(n, value=make_payload("one"), at=100 + n) for n in range(4)]
    job = FileBackedTopic(folder).run(EarlyCountJob(folder, Windows(), 1_000), records)
    assert rows(job.results(), "cnt", "stream_time_ms") == Counter(
        [(2, 101_000), (4, 103_000)]
    )


@pytest.mark.parametrize("windows", WINDOW_CONFIGS)
def test_closed_windows_match_model(folder, windows):
    job = FileBackedTopic(folder).run(ClosedWindowJob(folder, windows), *INPUT_BATCHES)
    assert rows(job.results()) == Counter(model(windows).closed)


@pytest.mark.parametrize("windows", WINDOW_CONFIGS)
def test_suppressed_counts_match_model(folder, windows):
    job = FileBackedTopic(folder).run(
        SuppressedCountJob(folder, windows, windows.lifetime_ms), *INPUT_BATCHES
    )
    assert rows(job.results(), *RELEASE_COLUMNS[:4]) == Counter(
        row[:4] for row in model(windows, windows.lifetime_ms).released
    )


@pytest.mark.parametrize(
    "windows, hold_ms",
    [*zip(WINDOW_CONFIGS, [1_000, 750, 1_000]), (Windows(), 0), (Windows(), 9_000)],
)
def test_early_counts_match_model(folder, windows, hold_ms):
    job = FileBackedTopic(folder).run(
        EarlyCountJob(folder, windows, hold_ms), *INPUT_BATCHES
    )
    assert rows(job.results(), *RELEASE_COLUMNS) == Counter(
        model(windows, hold_ms).released
    )


@pytest.mark.parametrize("windows", WINDOW_CONFIGS[:2])
def test_count_changelog_matches_model(folder, windows):
    job = FileBackedTopic(folder).run(
        CountChangelogJob(folder, windows), *INPUT_BATCHES
    )
    assert rows(job.results()) == Counter(model(windows).changes)


@pytest.mark.parametrize("windows", WINDOW_CONFIGS[1:])
def test_late_records_match_model(folder, windows):
    job = FileBackedTopic(folder).run(LateRecordJob(folder, windows), *INPUT_BATCHES)
    assert rows(job.results(), *POSITION, "stream_time_ms") == Counter(
        model(windows).late
    )
    values_by_position = {rec[:2]: rec.record_value for rec in RANDOM_RECORDS}
    assert all(
        values_by_position[row[:2]] == row[2]
        for row in rows(job.results(), *POSITION, "record_value")
    )


def test_malformed_batch_is_quarantined_without_advancing_stream_time(folder):
    job = FileBackedTopic(folder).run(
        SuppressedCountJob(folder),
        EXAMPLE_RECORDS[:2],
        [record(2, value="{", at=999)],
        EXAMPLE_RECORDS[7:],
    )
    assert rows(job.quarantine(), *POSITION, "record_value") == {(0, 2, "{"): 1}
    assert rows(job.results(), *COUNT_COLUMNS) == {("one", 100_000, 2): 1}


def test_rejects_suppression_too_short_for_final_counts(folder):
    with pytest.raises(ValueError):
        SuppressedCountJob(folder, Windows(4_000, 1), 4_000)


def test_early_counts_match_model_on_full_table(spark, data_dir):
    expected = WindowModel(load_records(data_dir), hold=1_000).released
    assert rows(jobs.early_window_counts(spark, data_dir), *RELEASE_COLUMNS) == Counter(
        expected
    )


def test_early_counts_with_grace_period_match_model_on_full_table(spark, data_dir):
    expected = WindowModel(load_records(data_dir), grace=30_000, hold=1_000).released
    assert rows(jobs.graced_early_counts(spark, data_dir), *RELEASE_COLUMNS) == Counter(
        expected
    )


def test_category_partitioning_matches_kafka_partitioner(spark):
    names = ["abc", "", "a", "abcd", "abcde", "größe.timeout", "在庫" * 9]
    categories = spark.createDataFrame([(name,) for name in names], "category string")
    partitions = dict(
        Windows(partitions=2**31 - 1).with_clock_scope(categories).collect()
    )
    assert partitions["abc"] == 479470107 and partitions == {
        name: partition_for_key(name, 2**31 - 1) for name in names
    }


def test_example_category_advances_stream_time_only_in_its_partition(folder):
    names = [f"c{n}" for n in range(9)]
    (advancing_key, same_partition_key, *_), (other_partition_key, *_) = (
        [name for name in names if partition_for_key(name, 2) == n] for n in range(2)
    )
    events = [
        (same_partition_key, 100),
        (other_partition_key, 100),
        (advancing_key, 105),
        (same_partition_key, 101),
        (other_partition_key, 101),
        (other_partition_key, 104),
    ]
    records = [
        record(n, value=make_payload(name), at=second)
        for n, (name, second) in enumerate(events)
    ]
    job = FileBackedTopic(folder).run(
        SuppressedCountWithEmitTimeJob(folder, Windows(partitions=2)),
        records[:3],
        records[3:],
    )
    emitted = rows(job.results(), "category", "new_partition", "cnt", "released_at_ms")
    assert emitted == Counter(
        [(same_partition_key, 0, 1, 105_000), (other_partition_key, 1, 2, 104_000)]
    )


@pytest.mark.parametrize("windows", [Windows(partitions=3), *WINDOW_CONFIGS[1:]])
def test_counts_with_emit_time_match_model(folder, windows):
    job = FileBackedTopic(folder).run(
        SuppressedCountWithEmitTimeJob(folder, windows, windows.lifetime_ms),
        *INPUT_BATCHES,
    )
    assert rows(job.results(), *RELEASE_COLUMNS[:4], "released_at_ms") == Counter(
        model(windows, windows.lifetime_ms).released
    )


def test_counts_stay_suppressed_across_batches_until_stream_time_advances(folder):
    first, same_time, older, newer = (
        record(n, None, make_payload(""), at=at)
        for n, at in [(0, 2), (4, 2), (5, 1), (6, 7)]
    )
    # The malformed payloads are synthetic test data.
    invalid_records = [
        record(n, value=value, at=999)
        for n, value in enumerate([None, "{", make_payload(None)], 1)
    ]
    job = SuppressedCountWithEmitTimeJob(folder, Windows(partitions=2))
    FileBackedTopic(folder).run(
        job, [first, first], [], invalid_records, [first, same_time, older], [newer]
    )
    assert rows(job.results(), *COUNT_COLUMNS, "released_at_ms") == {
        ("", 0, 3, 7_000): 1
    }
    assert job.quarantine().columns == [*ARRIVAL_ORDER, "created_at", "record_value"]
    assert rows(job.quarantine(), "record_value") == Counter([(None,), ("{",)])


def test_category_is_hashed_once_per_record_and_once_per_window(
    spark, folder, monkeypatch
):
    hash_calls = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        windowing, "murmur2", udf(lambda category: hash_calls.add(1) or 0, "bigint")
    )
    records = [record(n, value=make_payload("one"), at=100 + n) for n in range(12)]
    job = FileBackedTopic(folder).run(
        SuppressedCountWithEmitTimeJob(folder, Windows(partitions=2)), records
    )
    assert (
        rows(job.results(), "cnt") == {(4,): 2} and hash_calls.value == len(records) + 3
    )


def test_lookup_ahead_of_stream_time_uses_fewer_shuffles(spark, capsys):
    times = [100, 100, 103, 101, 103, 109]
    records = digested(
        create_records_df(
            spark,
            [record(n, value=make_payload("one"), at=at) for n, at in enumerate(times)],
        )
    )
    stream_time_df = cut_lineage(
        windowing.with_stream_time(records, Windows(), time_order(records))
    )
    pending_df = spark.range(99, 111).selectExpr(
        "'one' AS category", "id * 1000 AS due"
    )
    expected = [100_000] * 2 + [103_000] * 3 + [109_000] * 6 + [None]
    shuffle_counts = {}
    for ahead in (False, True):
        result_df = windowing.with_time_reached(
            pending_df, stream_time_df, Windows(), col("due"), "reached", ahead=ahead
        )
        result_df.explain()
        shuffle_counts[ahead] = capsys.readouterr().out.count("Exchange")
        assert [row.reached for row in sorted(result_df.collect())] == expected
    assert shuffle_counts[True] < shuffle_counts[False]


def test_counts_with_per_partition_stream_time_match_model_on_full_table(
    spark, data_dir
):
    records = load_records(data_dir)
    expected = WindowModel(
        records, partitions=len({rec.partition_id for rec in records})
    ).released
    result_df = jobs.partition_clock_window_counts(spark, data_dir)
    assert rows(result_df, *RELEASE_COLUMNS[:4], "released_at_ms") == Counter(expected)


def test_in_order_records_from_multiple_kafka_partitions_are_not_late(folder):
    records = [
        record(n // 4, value=make_payload("one"), at=n / 4, partition=n % 4)
        for n in range(240)
    ]
    kafka_df = (
        FileBackedTopic(folder)
        .deliver([*records, record(60, value=make_payload("one"), at=1, partition=2)])
        .selectExpr(
            "partition_id AS partition",
            "record_offset AS offset",
            "created_at AS timestamp",
            "binary(record_key) AS key",
            "binary(record_value) AS value",
            "headers",
            "'reports' AS topic",
        )
    )
    job = LateRecordJob(folder)
    job.run(from_kafka_rows(kafka_df))
    assert rows(job.results(), *POSITION) == {(2, 60): 1}
    count_job = ClosedWindowJob(folder / "counts")
    count_job.run(from_kafka_rows(kafka_df))
    assert rows(count_job.results(), "cnt") == {(16,): 14}


@pytest.mark.parametrize(
    "job_type", [ClosedWindowJob, WatermarkCountJob, CountTableJob, ClusterSizeJob]
)
def test_records_from_different_topics_and_exploded_values_are_not_deduplicated(
    folder, job_type
):
    def copy_to_two_topics(records):
        return records.withColumn("topic", explode(lit(["a", "b"])))

    def repeat_three_times(records):
        return flat_map_values(records, lambda key, value: array_repeat(value, 3))

    records = [
        record(n, value=make_payload("one"), at=100, arrived=0) for n in range(10)
    ]
    job = job_type(folder).after(
        copy_to_two_topics, repeat_three_times, repeat_three_times
    )
    FileBackedTopic(folder).run(
        job, records[:6] * 2, [*records, record(10, value=make_payload("one"), at=109)]
    )
    assert (
        max(row.asDict().get("cnt", row[-1]) for row in job.results().collect())
        == 10 * 2 * 3 * 3
    )


def test_rejects_stage_that_drops_record_identity_column(folder):
    job = CountTableJob(folder).after(lambda records: records.drop("topic"))
    with pytest.raises(ValueError, match="topic"):
        job.run(FileBackedTopic(folder).stream.withColumn("topic", lit("a")))


def test_watermark_job_counts_pre_epoch_windows(folder):
    records = [
        record(n, value=make_payload("one"), at=second)
        for n, second in enumerate([-20, -10, 1, 9])
    ]
    job = FileBackedTopic(folder).run(
        WatermarkCountJob(folder), records[:1], records[1:]
    )
    assert rows(job.results(), "window_start_ms", "cnt") == Counter(
        [(-20_000, 1), (-12_000, 1), (0, 1)]
    )


def test_watermark_counts_are_between_on_time_and_total_counts(spark, data_dir):
    bounds = {
        row[:2]: row[2:] for row in fetch_sql_rows(WATERMARK_COUNT_BOUNDS, data_dir)
    }
    result = jobs.watermark_window_counts(spark, data_dir).collect()
    counts = {row[:2]: row.cnt for row in result}
    assert (
        len(counts) == len(result)
        and counts.keys() <= bounds.keys()
        and min(counts.values()) >= 1
    )
    assert all(
        lower <= counts.get(window, 0) <= upper
        for window, (lower, upper) in bounds.items()
    )


def test_watermark_job_counts_open_windows_exactly_and_evicts_closed_windows(
    spark, folder
):
    first, out_of_order, closing = (
        record(n, value=make_payload("one"), at=at)
        for n, at in enumerate([103, 101, 104])
    )
    job = FileBackedTopic(folder).run(
        WatermarkCountJob(folder), [first], [first, out_of_order], [closing]
    )
    assert rows(job.results(), *COUNT_COLUMNS) == {("one", 100_000, 2): 1}
    assert spark.read.format("statestore").load(job.checkpoint.uri).count() == 1


def test_count_table_accepts_late_records_and_ignores_duplicates_and_empty_runs(folder):
    topic = FileBackedTopic(folder)
    job = topic.run(
        CountTableJob(folder), EXAMPLE_RECORDS[5:], EXAMPLE_RECORDS[:6], EXAMPLE_RECORDS
    )
    job.run(topic.stream)
    assert rows(job.results(), *COUNT_COLUMNS) == Counter(
        [
            ("one", 100_000, 3),
            ("two", 100_000, 1),
            ("one", 104_000, 1),
            ("two", 104_000, 1),
            ("one", 108_000, 1),
        ]
    )


def test_correction_is_idempotent_and_preserves_other_windows(spark, folder):
    schema = "category string, window_start_ms long, {} long"
    table = CorrectableCounts(folder)
    table.load(spark.createDataFrame([("a", 0, 2), ("b", 0, 5)], schema.format("cnt")))
    for _ in range(2):
        table.correct(
            spark.createDataFrame([("a", 0, 3), ("c", 0, 1)], schema.format("late_cnt"))
        )
        assert rows(table.read(), *COUNT_COLUMNS) == Counter(
            [("a", 0, 5), ("b", 0, 5), ("c", 0, 1)]
        )
