"""Tests for call outcomes, record routing, fail-fast stops and restarts."""

import multiprocessing
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import (
    FileBackedTopic,
    create_records_df,
    record,
    rows,
    count_scanned_rows,
)
from tests.odd_tables import ERROR_CLASS_PARENTS
from weirline.jobs.routing import fail_fast_stop, load_call_log, stand_in_call
from weirline.operators import call_log
from weirline.operators.call_log import CallLog, StreamedCalls
from weirline.operators.calls import (
    FATAL,
    OK,
    OUTCOME_COLUMNS,
    RECOVERABLE,
    make_python_call,
    retry_on_outcome,
    try_map_records,
)
from weirline.operators.dead_letters import cause_lines
from weirline.operators.hierarchy import ancestors
from weirline.operators.routing import (
    Routes,
    find_first_fatal_records,
    raise_if_stopped,
)
from weirline.plans.joins import likely_matches
from weirline.records import KEY_AND_VALUE, POSITION
from weirline.sources.tables import read_records, read_table
from weirline.stops import StoppedAtRecord
from weirline.streaming.deployment import Deployment
from weirline.streaming.routing import RoutingJob


def application(key, value):
    error = {
        "k2": LookupError("tr exc"),
        "k3": IndexError("tr exc"),
        "k4": RuntimeError("bad exc"),
    }.get(key)
    if error:
        raise error
    return value.upper()


CALL = make_python_call(application, recoverable=[LookupError])
RECORDS = [
    record(
        n, f"k{n}", f"v{n}", headers=[("exception cause", b"old")] if n == 3 else None
    )
    for n in range(1, 6)
]
ROUTED_COLUMNS = ("topic", *KEY_AND_VALUE)


def test_successes_contain_result_and_dead_letters_contain_input_and_causes(folder):
    routed_df = (
        FileBackedTopic(folder).run(RoutingJob(folder, CALL), RECORDS[:3]).results()
    )
    assert rows(routed_df, *ROUTED_COLUMNS) == Counter(
        [
            ("success", "k1", "V1"),
            ("myErrorTopic", "k2", "v2"),
            ("myErrorTopic", "k3", "v3"),
        ]
    )
    assert set(rows(cause_lines(routed_df), "cause_no", "log_line")) == {
        (1, "got error event - k2 : v2 : tr exc"),
        (1, "got error event - k3 : v3 : old"),
        (2, "got error event - k3 : v3 : tr exc"),
    }


def test_fatal_error_blocks_batch_commit_until_dead_lettering_is_enabled(folder):
    topic = FileBackedTopic(folder)
    job = topic.run(RoutingJob(folder, CALL), RECORDS[:2])
    topic.deliver(RECORDS[1:])
    for _ in range(2):
        with pytest.raises(StoppedAtRecord) as exc_info:
            job.run(topic.stream)
        assert (
            exc_info.value.partition_id,
            exc_info.value.record_offset,
            exc_info.value.reason,
        ) == (0, 4, "RuntimeError")
        assert rows(job.results(), "record_offset") == Counter([(1,), (2,)])

    RoutingJob(folder, CALL, Routes(dead_letter_fatal=True)).run(topic.stream)
    expected_outcomes = [OK, RECOVERABLE, RECOVERABLE, FATAL, OK]
    assert rows(job.results(), "record_offset", "outcome") == Counter(
        enumerate(expected_outcomes, 1)
    )


def test_all_routes_share_one_call_per_record(spark, folder):
    call_count = spark.sparkContext.accumulator(0)

    def counting_application(key, value):
        call_count.add(1)
        return application(key, value)

    FileBackedTopic(folder).run(
        RoutingJob(folder, make_python_call(counting_application, [LookupError])),
        RECORDS[:3] * 2,
        RECORDS[:2],
    )
    assert call_count.value == 3


def test_filtering_on_outcome_does_not_repeat_calls(spark):
    call_count = spark.sparkContext.accumulator(0)

    def divide(offset):
        call_count.add(1)
        return 12 // (offset - 2)

    result_df = try_map_records(
        create_records_df(spark, RECORDS), divide, "int", ["record_offset"]
    )
    [failure] = result_df.filter(~col("ok")).collect()
    assert (failure.record_key, failure.result, failure.error_class) == (
        "k2",
        None,
        "ZeroDivisionError",
    )
    assert "ArithmeticError" in failure.error_bases
    assert call_count.value == len(RECORDS)


def test_unrelated_exception_with_same_name_is_fatal(spark):
    def raise_timeout(key, value):
        raise TimeoutError if key == "k1" else multiprocessing.TimeoutError

    result_df = make_python_call(raise_timeout, [TimeoutError])(
        create_records_df(spark, RECORDS[:2])
    )
    assert rows(result_df, "record_key", "outcome") == Counter(
        [("k1", RECOVERABLE), ("k2", FATAL)]
    )


def test_result_type_mismatch_fails_only_affected_record(spark):
    results_by_key = {"k1": 1, "k2": "two", "k3": 2**40, "k4": None, "k5": 5}
    result_df = try_map_records(
        create_records_df(spark, RECORDS).coalesce(1),
        results_by_key.get,
        "int",
        ["record_key"],
    )
    assert rows(result_df, "record_offset", "result", "error_class") == Counter(
        [
            (1, 1, None),
            (2, None, "UnfitResult"),
            (3, None, "UnfitResult"),
            (4, None, None),
            (5, 5, None),
        ]
    )


def test_batch_scans_only_relevant_ranges_of_failure_log(spark, folder):
    log_df = spark.range(60_000).selectExpr(
        "id % 3 AS partition_id", "id div 3 AS record_offset", "1 AS attempt"
    )
    log_df = log_df.selectExpr(
        "*",
        "'Busy' AS error_class",
        "'' AS error_message",
        f"'{RECOVERABLE}' AS outcome",
    )
    batch_df = create_records_df(
        spark,
        [
            record(5_000 * n + step, partition=n)
            for n in range(3)
            for step in range(900)
        ],
    )
    outcomes_df = (
        StreamedCalls(CallLog(log_df), folder / "log")
        .first_call(batch_df)
        .select("outcome")
    )
    assert rows(outcomes_df) == {(RECOVERABLE,): 2_700}
    assert 2_700 <= count_scanned_rows(outcomes_df) < 2 * 2_700


@pytest.mark.parametrize("run", [2_000, 20_000])
def test_failure_lookup_uses_few_join_keys_regardless_of_batch_size(
    spark, folder, monkeypatch, run
):
    counts = {}

    def likely_matches_spy(failures_df, lookup_df, keys):
        matches_df = likely_matches(failures_df, lookup_df, keys)
        counts.update(
            keys=lookup_df.select(*keys).distinct().count(), matches=matches_df.count()
        )
        return matches_df

    monkeypatch.setattr(call_log, "likely_matches", likely_matches_spy)
    # Push down a single range for all partitions, so that it covers the whole log.
    monkeypatch.setattr(call_log, "PUSHED_RANGES", 1)
    log_df = spark.range(9 * run).selectExpr(
        "id % 3 AS partition_id", "id div 3 AS record_offset", "1 AS attempt"
    )
    log_df = log_df.selectExpr(
        "*",
        "'Busy' AS error_class",
        "'' AS error_message",
        f"'{RECOVERABLE}' AS outcome",
    )
    batch_df = spark.range(3 * run).selectExpr(
        f"id div {run} AS partition_id", "id AS record_offset"
    )
    assert rows(
        StreamedCalls(CallLog(log_df), folder / "log").first_call(batch_df), "outcome"
    ) == {(RECOVERABLE,): 3 * run}
    assert counts["keys"] < 200 and counts["matches"] < 1.1 * 3 * run


@pytest.mark.parametrize("wanted", ["true", "record_offset % 2 = 0", "false"])
def test_streamed_outcomes_match_full_log_with_duplicates_nulls_or_gaps(
    spark, folder, odd_dir, wanted
):
    log = load_call_log(spark, odd_dir)
    records_df = read_table(spark, odd_dir, "input_records")
    streamed_calls = StreamedCalls(log, folder / "log")
    batch_df = records_df.filter(wanted).select(*POSITION, *KEY_AND_VALUE)
    compared_columns = (*batch_df.columns, *OUTCOME_COLUMNS)
    assert rows(streamed_calls.first_call(batch_df), *compared_columns) == rows(
        log.first_call(batch_df), *compared_columns
    )
    assert rows(streamed_calls.first_non_fatal_call(batch_df)) == rows(
        log.first_non_fatal_call(batch_df)
    )


def test_routing_stop_is_logged_and_raised_in_strict_mode(spark, odd_dir, caplog):
    with pytest.raises(StoppedAtRecord) as exc_info:
        fail_fast_stop(spark, odd_dir, strict=True)
    assert (
        f"partition {exc_info.value.partition_id}, offset {exc_info.value.record_offset}"
        in caplog.text
    )


def test_stop_error_reports_partition_and_offset(spark):
    raise_if_stopped(
        find_first_fatal_records(CALL(create_records_df(spark, RECORDS[:3])))
    )
    with pytest.raises(StoppedAtRecord, match="partition 0, offset 4"):
        raise_if_stopped(
            find_first_fatal_records(CALL(create_records_df(spark, RECORDS)))
        )


@pytest.mark.parametrize("outcome", [RECOVERABLE, FATAL])
def test_iterative_retries_match_call_log_outcomes(spark, odd_dir, outcome):
    log = load_call_log(spark, odd_dir)
    records_df = read_records(spark, odd_dir, "record_value")

    def replay_attempt(pending_df):
        failures_df = log.failures.distinct().withColumnRenamed("attempt", "calls")
        return pending_df.join(failures_df, [*POSITION, "calls"], "left").fillna(
            {"outcome": OK}
        )

    reference_call = (
        log.first_non_fatal_call if outcome == FATAL else log.first_settled_call
    )
    compared_columns = (*POSITION, "outcome", "calls", "error_class")
    assert rows(
        retry_on_outcome(replay_attempt, outcome)(records_df), *compared_columns
    ) == rows(reference_call(records_df), *compared_columns)


def test_transitive_closure_matches_for_large_and_small_hierarchy_strategies(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(40)]
    classes_df = spark.createDataFrame(
        [*ERROR_CLASS_PARENTS.items(), *chain], "class_name string, parent_name string"
    )
    pairs = rows(ancestors(classes_df))
    assert pairs == rows(ancestors(classes_df, small=3))
    assert {ancestor for name, ancestor in pairs if name == "Chick"} == {"Hen", "Egg"}
    assert ("c0", "c40") in pairs and ("Hen", "Hen") not in pairs


def test_restarted_deployment_processes_only_new_messages(spark, folder, odd_dir):
    outbox_df = read_table(spark, odd_dir, "outbox_messages")
    expected_df = stand_in_call(outbox_df.withColumn("record_value", lit("")))

    first_deployment = Deployment(folder, stand_in_call)
    first_deployment.run(
        expected_df.filter(col("outcome") == OK).select(outbox_df.columns)
    )
    assert first_deployment.causes().isEmpty()

    restarted_deployment = Deployment(folder, stand_in_call)
    restarted_deployment.run(outbox_df)
    assert rows(restarted_deployment.router.results(), "message_id", "outcome") == rows(
        expected_df, "message_id", "outcome"
    )
    failed_df = expected_df.filter(col("outcome") != OK)
    assert rows(restarted_deployment.causes(), "message_id", "cause") == rows(
        failed_df, "message_id", "error_message"
    )
