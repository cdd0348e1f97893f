"""Tests that user code gives the same results in one pass, across batches, and with hot scopes split into blocks."""

from collections import Counter

import pytest
from pyspark.sql.functions import isnull, lit, octet_length

from tests.comparison import assert_matches_sql
from tests.helpers import FileBackedTopic, create_records_df, record, rows, split
from tests.models import in_arrival_order, load_records
from weirline.functions.headers import header_list
from weirline.jobs import user_code_sql
from weirline.jobs.user_code import (
    LENGTH_CHECKSUM,
    CategoryChangeTransformer,
    DeadLetterCountProcessor,
    ResettingCountTransformer,
)
from weirline.operators.clusters import CLUSTER_KEY, batch_start
from weirline.operators.folds import Fold, fold_groups
from weirline.operators.payloads import select_categorized, with_category
from weirline.operators.user_code import (
    HOT_SCOPE_ROWS,
    Processor,
    Transformer,
    append_headers,
)
from weirline.records import HEADERS_TYPE, RECORD_COLUMNS
from weirline.sources.tables import read_records
from weirline.streaming.user_code import UserCodeJob

parametrize_hot_rows = pytest.mark.parametrize("hot_rows", [HOT_SCOPE_ROWS, 6])


def run_in_batches(folder, job, records, preprocess):
    topic = FileBackedTopic(folder)
    for batch in split(records, 3):
        job.run(preprocess(topic.deliver(batch)))
    return job


def sort_by_offset(records):
    return sorted(records, key=lambda row: row[1])


@parametrize_hot_rows
def test_transformer_state_persists_across_batches(folder, odd_dir, hot_rows):
    job = run_in_batches(
        folder,
        UserCodeJob(folder, CategoryChangeTransformer(), hot_rows),
        sort_by_offset(load_records(odd_dir)),
        lambda df: select_categorized(df.dropna(subset="record_key"), *RECORD_COLUMNS),
    )
    assert_matches_sql(job.results(), user_code_sql.CUSTOM_TRANSFORMER, odd_dir)


@parametrize_hot_rows
def test_value_transformer_state_and_timer_persist_across_batches(
    folder, odd_dir, hot_rows
):
    job = UserCodeJob(folder, ResettingCountTransformer(), hot_rows)
    run_in_batches(folder, job, in_arrival_order(load_records(odd_dir)), with_category)
    assert_matches_sql(job.results(), user_code_sql.CUSTOM_VALUE_TRANSFORMER, odd_dir)


@parametrize_hot_rows
def test_processor_state_is_readable_from_new_job_instance(folder, odd_dir, hot_rows):
    dead_letters = sort_by_offset(load_records(odd_dir, "dead_letters"))
    job = UserCodeJob(folder, DeadLetterCountProcessor(), hot_rows)
    run_in_batches(folder, job, dead_letters, lambda df: df.dropna(subset="record_key"))
    assert_matches_sql(
        UserCodeJob(folder, DeadLetterCountProcessor()).states(),
        user_code_sql.CUSTOM_PROCESSOR,
        odd_dir,
    )


@pytest.mark.parametrize("count", [HOT_SCOPE_ROWS, HOT_SCOPE_ROWS + 1])
def test_process_is_called_once_per_record_with_or_without_scope_splitting(
    spark, folder, count
):
    call_count = spark.sparkContext.accumulator(0)

    class CallCountingTransformer(ResettingCountTransformer):
        def process(self, record, state):
            call_count.add(1)
            return ResettingCountTransformer.process(self, record, state)

    job = UserCodeJob(folder, CallCountingTransformer()).after(
        lambda df: df.withColumn("category", lit("one"))
    )
    FileBackedTopic(folder).run(
        job, [record(offset, arrived=0) for offset in range(count)]
    )
    assert (
        call_count.value
        == job.results().filter("new_value = record_offset + 1").count()
        == count
    )


@parametrize_hot_rows
def test_timer_fires_every_interval_for_busy_sparse_and_idle_keys(folder, hot_rows):
    class TimerRecordingProcessor(Processor):
        in_arrival_order, timer_ms, state_schema = True, 5_000, "fired array<bigint>"

        def initial_state(self):
            return {"fired": []}

        def process(self, record, state):
            pass

        summarize = process

        def on_timer(self, fired_ms, state):
            state["fired"].append(fired_ms)

        def merge(self, earlier, later):
            return {"fired": earlier["fired"] + later["fired"]}

    arrivals = [
        (0, "idle"),
        (0, "sparse"),
        *((second, "busy") for second in range(0, 61, 3)),
        (60, "sparse"),
    ]
    records = [
        record(offset, key, arrived=second)
        for offset, (second, key) in enumerate(arrivals)
    ]
    states = (
        FileBackedTopic(folder)
        .run(
            UserCodeJob(folder, TimerRecordingProcessor(), hot_rows), *split(records, 2)
        )
        .states()
        .collect()
    )
    assert [row.fired for row in states] == [list(range(5_000, 60_001, 5_000))] * 3


def test_user_code_reads_and_appends_headers_without_changing_other_columns(spark):
    def count_hops(headers):
        return [("hops", bytes([len(headers)])), ("hops", None)] if headers else []

    records_df = create_records_df(
        spark,
        [
            record(0, at=7, headers=[("hops", b"\xff"), (None, b"")]),
            record(1, None, None),
        ],
    )
    result_df = append_headers(records_df, count_hops)
    assert rows(result_df.drop("headers")) == rows(records_df.drop("headers"))
    headers_df = result_df.select(header_list("headers"), isnull("headers"))
    assert rows(headers_df) == Counter(
        [("hops=ff,null=,hops=02,hops=null", False), ("", True)]
    )


def test_stateful_transformer_writes_headers_and_preserves_timestamps(spark, folder):
    class CountHeaderTransformer(Transformer):
        state_schema = "seen int"
        output_schema = (
            f"record_key string, record_value string, headers {HEADERS_TYPE}"
        )

        def initial_state(self):
            return {"seen": 0}

        def process(self, record, state):
            state["seen"] += 1
            count_header = {
                "header_key": "seen",
                "header_value": bytes([state["seen"]]),
            }
            return (
                record.record_key,
                record.record_value,
                [*(record.headers or []), count_header],
            )

    job = FileBackedTopic(folder).run(
        UserCodeJob(folder, CountHeaderTransformer()),
        [record(0, at=3), record(1, at=4, headers=[("a", b"b")])],
    )
    expected = [
        record(0, at=3, headers=[("seen", b"\1")]),
        record(1, at=4, headers=[("a", b"b"), ("seen", b"\2")]),
    ]
    assert (
        job.results().select(*RECORD_COLUMNS).orderBy("record_offset").collect()
        == create_records_df(spark, expected).collect()
    )


def test_split_fold_matches_unsplit_fold(spark, odd_dir):
    records_df = select_categorized(read_records(spark, odd_dir), *RECORD_COLUMNS)
    input_df = records_df.select(
        "*", batch_start(), octet_length("record_value").alias("value_bytes")
    )
    folded_df = fold_groups(
        input_df, CLUSTER_KEY, LENGTH_CHECKSUM, hot_rows=6
    ).withColumnRenamed("total", "checksum")
    assert_matches_sql(folded_df, user_code_sql.CUSTOM_FOLD, odd_dir)


def test_fold_splits_hot_key_and_calls_step_once_per_row(spark):
    step_count, combine_count = (spark.sparkContext.accumulator(0) for _ in range(2))

    def step(acc, row):
        step_count.add(1)
        return acc + row.record_value

    def combine(earlier, later, later_count):
        combine_count.add(1)
        return earlier + later

    records_df = create_records_df(
        spark, [record(n, value=str(n % 10)) for n in range(50)]
    )
    folded_df = fold_groups(
        records_df,
        ["record_key"],
        Fold("", step, "string", ["record_value"], combine),
        hot_rows=6,
    )
    assert rows(folded_df, "total") == {("0123456789" * 5,): 1}
    assert step_count.value == 50 and combine_count.value > 1


def test_fold_without_combine_uses_fresh_accumulator_per_group_and_processes_rows_in_order(
    spark,
):
    def append_value(acc, row):
        acc.append(row.record_value)
        return acc

    records_df = create_records_df(
        spark, [record(n, "ab"[n % 2], str(n), arrived=-n) for n in range(5)]
    )
    folded_df = fold_groups(
        records_df,
        ["record_key"],
        Fold([], append_value, "array<string>", ["record_value"]),
        hot_rows=1,
    )
    assert sorted(map(tuple, folded_df.collect())) == [
        ("a", 3, ["4", "2", "0"]),
        ("b", 2, ["3", "1"]),
    ]


def test_open_and_close_hooks_wrap_record_processing_in_each_task(spark, folder):
    open_count, close_count = (spark.sparkContext.accumulator(0) for _ in range(2))

    class KeyHistoryTransformer(Transformer):
        scope = ("partition_id",)
        state_schema = "seen array<string>"

        def open(self):
            open_count.add(1)
            self.separator = "+"

        def initial_state(self):
            return {"seen": []}

        def process(self, record, state):
            state["seen"].append(record.record_key)
            return (
                None
                if record.record_key == "b"
                else (self.separator.join(state["seen"]), record.record_value)
            )

        def close(self):
            close_count.add(1)

    job = FileBackedTopic(folder).run(
        UserCodeJob(folder, KeyHistoryTransformer()),
        [record(0, "a"), record(1, "b")],
        [record(2, "c")],
    )
    assert rows(job.results(), "record_offset", "record_key") == Counter(
        [(0, "a"), (2, "a+b+c")]
    )
    assert open_count.value == close_count.value >= 2
