"""Tests for physical plan properties that affect scalability, and for jobs on empty tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id, udf

from tests.helpers import FileBackedTopic, record, make_payload, rows, shuffled_columns
from tests.odd_tables import write_tables
from weirline.cli import available_jobs
from weirline.jobs import (
    alerts,
    clusters,
    consumers,
    dead_letters,
    estimates,
    payloads,
    routing,
    topics,
    windows,
)
from weirline.operators.counter import CounterRules, count_records, key_sets
from weirline.operators.payloads import select_categorized, digested
from weirline.plans import ordering
from weirline.session import defaulting
from weirline.sources import replay
from weirline.sources.replay import replay_table
from weirline.sources.tables import read_table
from weirline.streaming.stores import CounterJob
from weirline.streaming.topics import RekeyJob, TransformJob

LAZY_JOBS = [
    alerts.count_spikes,
    clusters.capped_clusters,
    consumers.commit_rewinds,
    consumers.consumer_lag,
    consumers.offset_gaps,
    dead_letters.dead_letter_clusters,
    estimates.approx_delay_quantiles,
    payloads.flat_map_values,
    routing.classify_errors,
    routing.failures_by_ancestor,
    topics.delivery_audit,
    topics.group_by_key,
    windows.grace_comparison,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_plans_avoid_python_udfs_and_non_equi_joins(spark, sample_dir, plan_of, job):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", plan_of(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job", [consumers.offset_gaps, consumers.consumer_lag, windows.grace_comparison]
)
def test_window_functions_are_partitioned_by_block(spark, sample_dir, plan_of, job):
    window_specs = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        plan_of(job(spark, sample_dir)),
    )
    assert window_specs and all("_block" in spec for spec in window_specs)


def test_parses_payload_once_and_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(
        select_categorized(read_table(spark, sample_dir, "input_records"), "created_at")
    )
    assert plan.count("from_json(") == 1
    assert "ReadSchema: struct<created_at:timestamp,record_value:string>" in plan


def test_pushes_down_first_attempt_filter_and_prunes_payloads(
    spark, sample_dir, plan_of
):
    plan = plan_of(routing.classify_errors(spark, sample_dir))
    assert (
        "EqualTo(attempt,1)" in plan
        and "ReadSchema: struct<partition_id:bigint,record_offset:bigint>" in plan
    )


def test_counter_does_not_send_payloads_to_python(spark, sample_dir, plan_of):
    records = read_table(spark, sample_dir, "input_records")
    rules = CounterRules()
    plan = plan_of(count_records(records, key_sets(records, rules), rules))
    arrow_inputs = re.findall(r"\) MapInArrow\nInput .*", plan)
    assert len(arrow_inputs) == 3 and not any(
        "record_value" in columns for columns in arrow_inputs
    )


def test_counter_does_not_send_arrays_to_python_per_record(spark, sample_dir, plan_of):
    records = read_table(spark, sample_dir, "input_records")
    rules = CounterRules()
    plan = plan_of(count_records(records, key_sets(records, rules), rules))
    per_record_inputs = re.findall(r"\) MapInArrow\nInput .*record_key.*", plan)
    assert per_record_inputs and not any(
        "held" in columns for columns in per_record_inputs
    )


def test_counter_shuffles_payloads_only_for_deduplication(spark, folder):
    shuffles = []

    def capture_shuffles(df):
        df.collect()
        shuffles.append(shuffled_columns(df))

    class Traced(CounterJob):
        def enrich(self, records):
            capture_shuffles(super().enrich(records))
            return super().enrich(records)

        def process_checked(self, records, commit):
            capture_shuffles(
                count_records(records, key_sets(records, self.rules), self.rules)
            )

    with defaulting(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        FileBackedTopic(folder).run(
            Traced(folder),
            [record(offset % 50, value=make_payload("one")) for offset in range(60)],
        )
    dedup_shuffles, count_shuffles = shuffles
    assert (
        len(dedup_shuffles) == 1
        and count_shuffles
        and not any("record_value" in columns for columns in count_shuffles)
    )


def test_counter_parses_batch_once_before_parallel_writes(spark, folder):
    parse_count = spark.sparkContext.accumulator(0)
    counts_before_writes = []
    counting_udf = udf(lambda key: parse_count.add(1) or key)

    class Traced(CounterJob):
        def enrich(self, records):
            return (
                super()
                .enrich(records)
                .withColumn("record_key", counting_udf("record_key"))
            )

        def process(self, records, commit):
            super().process(records, commit)
            counts_before_writes.append(parse_count.value)

    FileBackedTopic(folder).run(
        Traced(folder),
        [record(offset, value=make_payload("one")) for offset in range(20)],
    )
    assert counts_before_writes == [20] and parse_count.value == 20


def test_counting_jobs_do_not_stage_valid_payloads(spark, sample_dir):
    for topic in replay_table(spark, sample_dir, "input_records", digested, restarts=1):
        assert "record_value" not in topic.columns
    staged_df = digested(read_table(spark, sample_dir, "input_records"))
    assert staged_df.where("malformed_value is not null and not malformed").isEmpty()


def test_single_file_payloads_are_parsed_across_multiple_tasks(spark, folder):
    class Traced(RekeyJob):
        def enrich(self, records):
            return super().enrich(records).withColumn("task", spark_partition_id())

    with defaulting(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        job = FileBackedTopic(folder).run(
            Traced(folder),
            [record(offset % 50, value=make_payload("one")) for offset in range(60)],
        )
    rows_per_task = rows(job.results(), "task")
    assert len(rows_per_task) == 4 and rows_per_task.total() == 50


@pytest.mark.parametrize("restarts", [0, 1])
@pytest.mark.parametrize(
    "row_group_bytes, dealt", [(replay.ROW_GROUP_BYTES, True), (1, False)]
)
def test_replay_repartitions_only_small_tables(
    spark, sample_dir, folder, monkeypatch, restarts, row_group_bytes, dealt
):
    def with_task_id(records):
        return records.select(
            "partition_id",
            "record_offset",
            "arrived_at",
            spark_partition_id().alias("task"),
        )

    monkeypatch.setattr(replay, "PARSED_BYTES_PER_TASK", 1024)
    monkeypatch.setattr(replay, "ROW_GROUP_BYTES", row_group_bytes)
    job = TransformJob(folder)
    job.run_after_each(
        replay_table(
            spark, sample_dir, "input_records", with_task_id, restarts=restarts
        )
    )
    expected_df = (
        with_task_id(read_table(spark, sample_dir, "input_records"))
        .drop("task")
        .distinct()
    )
    assert rows(job.results().drop("task")) == rows(expected_df)
    assert (len(rows(job.results(), "task")) > 1) == dealt


def test_time_block_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TIME_BLOCK_ROWS", 100)
    timestamps_df = spark.range(30_000).selectExpr(
        "timestamp_seconds(id) AS arrived_at"
    )
    assert len(ordering.time_order(timestamps_df).cuts) == 300


def test_cluster_example_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        clusters.capped_clusters(spark, sample_dir)
    )


@pytest.mark.parametrize("job", available_jobs().values())
def test_jobs_handle_empty_tables(spark, tmp_path, job):
    assert len(job(spark, write_tables(tmp_path)).collect()) == (
        job is topics.peek_metrics
    )
