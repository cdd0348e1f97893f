"""Tests for keyed state stores and the counter: worked examples and consistency across batch boundaries."""

from collections import Counter

import pytest

from tests.comparison import assert_matches_sql
from tests.helpers import FileBackedTopic, record, make_payload, rows, split
from tests.models import expected_counter_output, parse_json_object, load_records
from weirline.jobs import stores_sql
from weirline.jobs.routing import load_call_log
from weirline.jobs.stores import stateful_counter
from weirline.operators.calls import make_python_call
from weirline.operators.counter import CounterRules
from weirline.operators.stores import load_saved_store
from weirline.plans.ordering import BLOCK_BITS
from weirline.sources.tables import read_table
from weirline.stops import StoppedAtRecord
from weirline.streaming.stores import (
    CounterJob,
    ErrorStoreJob,
    LatestValueJob,
    RecoveryJob,
    StoreSizeJob,
)

ENTRY_COLUMNS = ("store_key", "store_value")


@pytest.fixture(scope="module")
def in_offset_order(odd_dir) -> list[list]:
    """Return three batches, each with a third of every partition plus duplicates of the first five records."""
    records = sorted(load_records(odd_dir), key=lambda row: row[:2])
    partition_chunks = [
        split([row for row in records if row.partition_id == partition], 3)
        for partition in range(4)
    ]
    return [
        [row for chunk in chunks for row in chunk] + records[:5]
        for chunks in zip(*partition_chunks)
    ]


def make_failing_call(recoverable=(), fatal=()):
    def application(key, value):
        if value in recoverable or value in fatal:
            raise (LookupError if value in recoverable else RuntimeError)(value)
        return value

    return make_python_call(application, [LookupError])


def output_by_position(result_df) -> dict:
    output_rows = result_df.collect()
    assert len(output_rows) == len({row[:2] for row in output_rows})
    return {
        row[:2]: (
            row.out_key,
            row.counter,
            parse_json_object(row.out_value) or row.out_value,
        )
        for row in output_rows
    }


def test_latest_values_are_independent_of_order_and_duplicates(
    spark, folder, odd_dir, in_offset_order
):
    job = LatestValueJob(folder)
    job.load(load_saved_store(read_table(spark, odd_dir, "stored_entries"), "latest"))
    FileBackedTopic(folder).run(job, *reversed(in_offset_order), in_offset_order[1])
    assert_matches_sql(job.results(), stores_sql.STATE_UPSERT, odd_dir)


def test_stale_record_does_not_restore_deleted_key(folder):
    job = FileBackedTopic(folder).run(
        LatestValueJob(folder),
        [record(0, "k", "v"), record(1, "k", None)],
        [record(0, "k", "v")],
    )
    assert job.results().isEmpty()


def test_store_sizes_persist_across_batches(folder, odd_dir, in_offset_order):
    job = FileBackedTopic(folder).run(StoreSizeJob(folder), *in_offset_order)
    assert_matches_sql(job.results(), stores_sql.STATE_SIZE, odd_dir)


def test_error_store_persists_across_batches(spark, folder, odd_dir, in_offset_order):
    job = FileBackedTopic(folder).run(
        ErrorStoreJob(folder, load_call_log(spark, odd_dir).first_non_fatal_call),
        *in_offset_order,
    )
    assert_matches_sql(job.results(), stores_sql.ERROR_STORE, odd_dir)


def test_fatal_error_stops_error_store_job_even_with_null_key(folder):
    with pytest.raises(StoppedAtRecord):
        FileBackedTopic(folder).run(
            ErrorStoreJob(folder, make_failing_call(fatal=["v"])),
            [record(0, None, "v")],
        )


def test_recovery_state_persists_across_batches(
    spark, folder, odd_dir, in_offset_order
):
    job = RecoveryJob(folder, load_call_log(spark, odd_dir).first_call)
    job.load(load_saved_store(read_table(spark, odd_dir, "stored_entries"), "errors"))
    FileBackedTopic(folder).run(job, *in_offset_order)
    assert_matches_sql(job.results(), stores_sql.RECOVERY_STORE, odd_dir)
    assert rows(job.stops(), "partition_id") == Counter([(0,), (1,), (3,)])
    assert rows(job.drained(), "partition_id", "store_value") == {
        (0, "old"): 4,
        (1, "old"): 4,
        (2, "old"): 4,
    }


def test_example_recovery_rolls_back_and_drains_on_restart(folder):
    topic = FileBackedTopic(folder)
    records = [
        record(1, "k1", "v1"),
        record(2, "k2", "v2"),
        record(3, "k2", "v3"),
        record(4, "k4", "v4"),
    ]
    first_job = topic.run(
        RecoveryJob(folder, make_failing_call(["v2", "v3", "v5"], ["v4"])),
        records,
        [record(5, "k5", "v5")],
    )
    assert rows(first_job.results(), *ENTRY_COLUMNS) == {("nk2", "nv3"): 1}
    assert rows(first_job.stops(), "stop_offset", "error_class") == {
        (4, "RuntimeError"): 1
    }

    restarted_job = topic.run(
        RecoveryJob(folder, make_failing_call(["v5"])), [record(6, "k6", "v6")]
    )
    assert rows(restarted_job.drained(), "drain_offset", *ENTRY_COLUMNS) == {
        (4, "nk2", "nv3"): 1
    }
    assert rows(restarted_job.results(), *ENTRY_COLUMNS) == {("nk5", "nv5"): 1}


def test_restarts_without_new_input_process_backlog_and_retry_only_fatal_calls(
    spark, folder
):
    call_counts = [spark.sparkContext.accumulator(0) for _ in range(6)]

    def application(offset, attempt):
        call_counts[offset].add(1)
        if attempt <= {1: 2, 3: 1}.get(offset, 0):
            raise RuntimeError("fatal")
        raise LookupError("recoverable")

    def run_recovery_job() -> RecoveryJob:
        job = RecoveryJob(
            folder,
            make_python_call(application, [LookupError], ["record_offset", "calls"]),
        )
        job.run(stream_df)
        return job

    stream_df = FileBackedTopic(folder).deliver([record(n, f"k{n}") for n in range(6)])
    for pending_offsets, stored_offsets in [
        ("12345", "0"),
        ("12345", "0"),
        ("345", "12"),
        ("", "345"),
        ("", "345"),
    ]:
        job = run_recovery_job()
        assert rows(job.waiting(), "record_key") == Counter(
            (f"k{n}",) for n in pending_offsets
        )
        assert rows(job.results(), "store_key") == Counter(
            (f"nk{n}",) for n in stored_offsets
        )
    assert rows(job.drained(), "start_no", "store_key") == Counter(
        [(3, "nk0"), (4, "nk1"), (4, "nk2")]
    )
    assert [count.value for count in call_counts] == [
        1,
        3,
        1,
        2,
        1,
        1,
    ] and job.stops().isEmpty()


@pytest.mark.parametrize(
    "keys, counters",
    [
        (
            "abcdefghijkl",
            {0: "1", 1: "2", 3: "4", 4: "5", 6: "7", 7: "8", 9: None, 10: "1", 11: "2"},
        ),
        ("aabccd", {0: "1", 1: "1", 2: "2", 5: "4"}),
    ],
)
def test_example_counter(folder, keys, counters):
    job = FileBackedTopic(folder).run(
        CounterJob(folder),
        [record(n, key, make_payload("one")) for n, key in enumerate(keys)],
    )
    assert rows(job.results(), "record_offset", "counter") == Counter(counters.items())


@pytest.mark.parametrize(
    "rules",
    [CounterRules(), CounterRules(flush_at=4, drop_every=2), CounterRules(flush_at=1)],
)
def test_counter_matches_reference_model_across_blocks_and_batches(
    folder, odd_dir, in_offset_order, rules
):
    job = FileBackedTopic(folder).run(CounterJob(folder, rules), *in_offset_order)
    records = load_records(odd_dir)
    assert output_by_position(job.results()) == expected_counter_output(
        records, rules.flush_at, rules.drop_every
    )
    invalid_positions = {
        row[:2]
        for row in records
        if row.record_key is None or parse_json_object(row.record_value) is None
    }
    assert rows(job.quarantine(), "partition_id", "record_offset") == Counter(
        invalid_positions
    )


def test_key_set_carries_over_between_blocks_unless_flushed(folder):
    records = [
        record(n << BLOCK_BITS, key, make_payload("one"))
        for n, key in enumerate(["a", "", "a", "b", "", ""])
    ]
    job = FileBackedTopic(folder).run(
        CounterJob(folder, CounterRules(flush_at=3)), records * 2
    )
    assert [row.counter for row in sorted(job.results().collect())] == [
        "1",
        "2",
        "2",
        None,
        "1",
        "1",
    ]


def test_key_set_persists_across_batches_without_valid_records(folder):
    first, empty_key, last = (
        record(n, key, make_payload("one")) for n, key in [(0, "a"), (4, ""), (5, "a")]
    )
    # The malformed payloads are synthetic test data.
    invalid_records = [
        record(1, None, make_payload("one")),
        record(2, "b", None),
        record(3, "c", "{"),
    ]
    job = FileBackedTopic(folder).run(
        CounterJob(folder),
        [],
        [first, first],
        invalid_records * 2,
        [first, empty_key, last],
    )
    assert rows(job.results(), "record_offset", "counter") == Counter(
        [(0, "1"), (4, "2"), (5, "2")]
    )
    assert rows(job.quarantine()) == Counter(
        (*row[:2], row.record_key, row.record_value) for row in invalid_records
    )


def test_full_table_counter_recovers_from_crash(spark, data_dir):
    assert output_by_position(
        stateful_counter(spark, data_dir)
    ) == expected_counter_output(load_records(data_dir))
