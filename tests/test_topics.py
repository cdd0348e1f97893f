"""Tests for publishing to, subscribing to and copying topics."""

import json
import re
import tracemalloc
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit

from tests.comparison import fetch_sql_rows
from tests.helpers import FileBackedTopic, create_records_df, record, rows
from tests.models import EPOCH
from tests.odd_tables import write_tables
from weirline.jobs.consumers import start_positions
from weirline.jobs.topics import publish_records
from weirline.jobs.user_code import RecordLog, custom_record_action
from weirline.operators.calls import make_python_call
from weirline.records import POSITION
from weirline.sources.tables import read_table
from weirline.sources.topics import FolderTopics
from weirline.stops import StoppedAtRecord
from weirline.streaming.deployment import Publisher
from weirline.streaming.routing import BrokerRoutingJob
from weirline.streaming.topics import (
    ForEachJob,
    ObservedCopyJob,
    DeduplicationJob,
    TransformJob,
)


def send(topics: FolderTopics, topic: str, *records) -> None:
    topics.send(
        create_records_df(topics.folder.spark, records).withColumn("topic", lit(topic))
    )


def compact_json(category, text) -> str:
    serialized = json.dumps(
        {"category": category, "value": text}, separators=(",", ":"), ensure_ascii=False
    )
    return re.sub(
        r"\\(?:u(....)|.)",
        lambda escape: f"\\u{escape[1].upper()}" if escape[1] else escape[0],
        serialized,
    )


def test_published_records_preserve_message_content_and_queue_order(spark, data_dir):
    query = "SELECT message_id, message_key, category, message_text FROM outbox_messages ORDER BY queued_at, message_id"
    messages = fetch_sql_rows(query, data_dir)
    published_rows = publish_records(spark, data_dir).collect()
    assert len(published_rows) == len(messages)

    rows_by_id = {row.message_id: row for row in published_rows}
    partition_by_key = {}
    offsets_by_partition = defaultdict(list)
    for message_id, key, category, text in messages:
        row = rows_by_id[message_id]
        assert (row.topic, row.record_key, row.record_value) == (
            "test",
            key,
            compact_json(category, text),
        )
        assert (
            key is None
            or partition_by_key.setdefault(key, row.partition_id) == row.partition_id
        )
        offsets_by_partition[row.partition_id].append(row.record_offset)
    assert len(offsets_by_partition) > 1 and all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


@pytest.mark.parametrize("start, backlog", [("latest", []), ("earliest", [("a", 0)])])
def test_starting_offsets_are_resolved_only_once(folder, start, backlog):
    topics = FolderTopics(folder / "topics")
    job = TransformJob(folder / "job")
    send(topics, "a", record(0))
    job.run(topics.subscribe(["a", "b"], "group", start))
    for topic, offset in [("a", 1), ("b", 0), ("other", 5)]:
        send(topics, topic, record(offset))
    job.run(FolderTopics(folder / "topics").subscribe(["a", "b"], "group", start))
    assert rows(job.results(), "topic", "record_offset") == Counter(
        [*backlog, ("a", 1), ("b", 0)]
    )


def test_batch_with_fatal_error_is_not_sent_to_external_topics(folder):
    topics = FolderTopics(folder / "topics")
    send(topics, "in", record(0, value="1"), record(1, value="x"))
    job = BrokerRoutingJob(
        folder / "job", topics, make_python_call(lambda key, value: str(int(value)), [])
    )
    with pytest.raises(StoppedAtRecord):
        job.run(topics.subscribe(["in"], "group", "earliest"))
    assert rows(topics.read(), "topic") == {("in",): 2}


def test_deduplication_persists_across_restarts_and_distinguishes_nulls_from_strings(
    folder,
):
    records = [
        record(0, None, "v"),
        record(1, "v", None),
        record(2, "null", "v"),
        record(3, None, "v", at=0.000001),
    ]
    job = FileBackedTopic(folder).run(
        DeduplicationJob(folder),
        records,
        [record(9, None, "v", partition=1), records[1]],
    )
    assert rows(job.results(), "record_offset") == Counter(
        (offset,) for offset in range(4)
    )


def test_downstream_job_consumes_upstream_results(folder):
    topic = FileBackedTopic(folder)
    upstream = TransformJob(folder / "up")
    downstream = TransformJob(folder / "down")
    for offset in range(2):
        downstream.run(topic.run(upstream, [record(offset)]).follow_results())
    assert rows(downstream.results(), "record_offset") == Counter([(0,), (1,)])


def test_record_log_renders_nulls_and_preserves_strings_verbatim(spark, tmp_path):
    records = [
        record(0, None, " a\nb {} "),
        record(1, "", None),
        record(1, "", None),
        record(2, "", None),
    ]
    lines_df = custom_record_action(
        spark, write_tables(tmp_path, input_records=records)
    )
    empty_key_line = "GOT KEY  and VALUE null"
    assert rows(lines_df) == Counter(
        [
            (0, 0, "GOT KEY null and VALUE  a\nb {} "),
            (0, 1, empty_key_line),
            (0, 2, empty_key_line),
        ]
    )


def test_record_log_memory_usage_is_bounded(tmp_path):
    def measure_peak_memory(offsets):
        tracemalloc.start()
        try:
            with RecordLog(tmp_path.as_uri()) as log:
                for offset in offsets:
                    log(record(offset, value="v" * 200))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    # Warm up before measuring, because the first write also imports modules.
    measure_peak_memory([0])
    small_run_peak = measure_peak_memory(range(1, 10_000))
    large_run_peak = measure_peak_memory(range(10_000, 110_000))
    assert large_run_peak < 1.5 * small_run_peak
    assert sorted(pq.read_table(tmp_path)["record_offset"].to_pylist()) == list(
        range(110_000)
    )


def test_large_record_log_exposes_only_complete_files_without_data_loss(tmp_path):
    value = "é" * 2**20
    with RecordLog(tmp_path.as_uri()) as log:
        for offset in range(40):
            log(record(offset, value=value))
        assert pq.read_table(tmp_path)["record_offset"].to_pylist() == list(range(32))
    log_table = pq.read_table(tmp_path)
    assert sorted(log_table["record_offset"].to_pylist()) == list(range(40))
    assert log_table["log_line"].unique().to_pylist() == [
        f"GOT KEY k and VALUE {value}"
    ]


def test_observed_copy_collects_metrics_per_batch_without_changing_rows(spark, folder):
    records = [record(0), record(0), record(1, None, None)]
    job = ObservedCopyJob(folder, {"rows": count("*"), "key": F.max("record_key")})
    FileBackedTopic(folder).run(job, records[:2], records[2:])
    assert rows(job.metrics()) == Counter([(2, "k"), (1, None)])
    assert rows(job.results()) == rows(create_records_df(spark, records))


def test_foreach_action_runs_once_per_record(spark, folder):
    offset_sum = spark.sparkContext.accumulator(0)
    job = ForEachJob(folder, lambda row: offset_sum.add(row.record_offset))
    FileBackedTopic(folder).run(
        job, [record(1), record(1), record(10)], [record(10), record(100)]
    )
    assert offset_sum.value == 111


def test_foreach_action_processes_each_partition_in_offset_order(folder, tmp_path):
    def log_offset(row):
        with open(tmp_path / f"partition-{row.partition_id}", "a") as log_file:
            log_file.write(f"{row.record_offset} ")

    records = [
        record(n * 7 % 40, partition=partition)
        for n in range(40)
        for partition in range(2)
    ]
    FileBackedTopic(folder).run(
        ForEachJob(folder, log_offset),
        records,
        records + [record(40), record(40, partition=1)],
    )
    assert [path.read_text().split() for path in tmp_path.glob("partition-*")] == [
        list(map(str, range(41)))
    ] * 2


def test_restart_reuses_saved_starting_offsets_and_resolves_only_new_groups(
    spark, tmp_path
):
    def resolve_start_offsets(second: int, *group_names: str) -> Counter:
        groups = [
            (name, "latest", EPOCH + timedelta(seconds=second)) for name in group_names
        ]
        tables_dir = write_tables(
            tmp_path,
            input_records=[record(n) for n in range(10)],
            consumer_groups=groups,
        )
        return rows(
            start_positions(spark, tables_dir, folder=str(tmp_path / "starts")),
            "group_name",
            "start_offset",
        )

    assert resolve_start_offsets(3, "old") == {("old", 3): 1}
    assert resolve_start_offsets(8, "old", "new") == {("old", 3): 1, ("new", 8): 1}


def test_crash_after_send_does_not_lose_receipts(spark, folder, odd_dir, monkeypatch):
    publisher = Publisher(folder)
    outbox_df = read_table(spark, odd_dir, "outbox_messages")
    original_send = publisher.topics.send

    def send_then_crash(records):
        original_send(records)
        raise SystemExit

    monkeypatch.setattr(publisher.topics, "send", send_then_crash)
    with pytest.raises(SystemExit):
        publisher.publish(outbox_df)
    Publisher(folder).publish(outbox_df)
    assert rows(
        Publisher(folder).receipts().dropna(subset=POSITION), "message_id"
    ) == rows(outbox_df, "message_id")


def test_receipts_record_failed_attempt_error_and_retry_position(
    spark, folder, odd_dir, monkeypatch
):
    def fail_send(records):
        raise OSError("topic is full")

    publisher = Publisher(folder)
    outbox_df = read_table(spark, odd_dir, "outbox_messages")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(publisher.topics, "send", fail_send)
        publisher.publish(outbox_df)
    publisher.publish(outbox_df.filter("message_id < 1000000"))
    publisher.publish(outbox_df)

    positions = rows(publisher.published(), "message_id", *POSITION)
    assert (
        len({position[1:] for position in positions})
        == positions.total()
        == outbox_df.count()
    )
    expected = [
        receipt
        for position in positions
        for receipt in [(*position, None), (position[0], None, None, "topic is full")]
    ]
    assert rows(publisher.receipts()) == Counter(expected)


def test_redriven_dead_letters_and_messages_get_unique_positions_in_shared_topic(
    spark, folder, odd_dir
):
    publisher = Publisher(folder)
    publisher.publish(read_table(spark, odd_dir, "outbox_messages"))
    publisher.redrive(read_table(spark, odd_dir, "dead_letters"))
    expected_null_flags = {(False, True), (True, False)}
    published_df = publisher.published()
    assert set(rows(published_df, *POSITION).values()) == {1}
    assert (
        rows(published_df.select(isnull("message_id"), isnull("letter_offset"))).keys()
        == expected_null_flags
    )
