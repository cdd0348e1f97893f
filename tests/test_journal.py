"""Tests for atomic commits and exactly-once processing across crashes."""

from collections import Counter
from dataclasses import replace
from functools import partial

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import col, raise_error, udf

from tests.helpers import FileBackedTopic, create_records_df, record, make_payload, rows
from weirline.sources.folders import Folder, create_run_folder
from weirline.sources.journal import GRACE_COMMITS, Journal
from weirline.sources.replay import by_arrival, by_offset, replay
from weirline.streaming.clusters import ClusterSizeJob
from weirline.streaming.drills import crash_before_next_commit
from weirline.streaming.state import create_aggregating_store
from weirline.streaming.topics import TransformJob
from weirline.streaming.windows import SuppressedCountJob, WatermarkCountJob


class CrashAfterWriting:
    def process(self, records, commit):
        super().process(records, commit)
        commit.flush()
        raise RuntimeError("crash")


class CrashAfterCommitting:
    def handle_batch(self, batch_df, batch_id):
        super().handle_batch(batch_df, batch_id)
        raise RuntimeError("crash")


def make_records(*offsets: int) -> list:
    return [record(offset, value=make_payload("one"), arrived=0) for offset in offsets]


def test_append_accumulates_and_replace_overwrites(spark, folder):
    journal = Journal(folder)
    assert journal.find("log") is None
    for row_id in (9, 10):
        with journal.commit() as commit:
            commit.append("log", spark.range(row_id, row_id + 1))
            commit.replace("state", spark.range(row_id, row_id + 1))
    assert (rows(journal.read("log")), rows(journal.read("state"))) == (
        Counter([(9,), (10,)]),
        {(10,): 1},
    )


def test_failed_write_rolls_back_entire_commit(spark, folder):
    journal = Journal(folder)
    with pytest.raises((PySparkException, Py4JJavaError)), journal.commit() as commit:
        commit.append("good", shared_df := commit.share(spark.range(3)))
        commit.append(
            "bad", spark.range(3).select(raise_error("broken").cast("int").alias("id"))
        )
    assert (
        journal.find("good") is None
        and not shared_df.is_cached
        and not folder.glob("_attempt-*")
    )


def test_finds_latest_commit_without_listing_history(folder, monkeypatch):
    writer = Journal(folder)
    for commit_id in range(40):
        with writer.commit(latest=commit_id):
            pass
    exists_calls, original_exists = [], Folder.exists
    monkeypatch.setattr(Folder, "glob", None)
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda path: exists_calls.append(path) or original_exists(path),
    )
    assert writer.marks() == {"latest": 39} and len(exists_calls) == 1
    assert Journal(folder).marks() == {"latest": 39} and len(exists_calls) < 20


def test_old_snapshots_expire_unless_written_by_another_run(spark, folder):
    previous_journal = Journal(folder)
    journal = Journal(folder)
    for commit_id, writer in enumerate(
        [previous_journal, *[journal] * (GRACE_COMMITS + 3)]
    ):
        with writer.commit() as commit:
            commit.append("log", spark.range(1))
            commit.replace("state", spark.range(commit_id, commit_id + 1))
    retained_commits = sorted(
        int(path.parent.name.partition("=")[2])
        for path in folder.glob("commit=*/table=state")
    )
    assert retained_commits == [0, *range(commit_id - GRACE_COMMITS, commit_id + 1)]
    assert (journal.read("log").count(), rows(journal.read("state"))) == (
        commit_id + 1,
        {(commit_id,): 1},
    )


def test_lookup_merges_only_requested_keys(spark, folder):
    journal = Journal(folder)
    store = create_aggregating_store("totals", ["id"])
    with journal.commit() as commit:
        store.upsert(
            commit, spark.range(50_000).selectExpr("nullif(id, 0) AS id", "1 AS total")
        )
    assert rows(
        store.lookup(journal, spark.sql("VALUES 7, NULL AS wanted(id)"))
    ) == Counter([(7, 1), (None, 1)])


def test_rejects_concurrent_commit_with_same_number(spark, folder):
    journal = Journal(folder)
    with pytest.raises(FileExistsError), journal.commit() as slow_commit:
        slow_commit.append("log", spark.range(5))
        with journal.commit() as fast_commit:
            fast_commit.append("log", spark.range(1))
    assert journal.read("log").count() == 1


def test_compaction_preserves_store_contents(spark, folder):
    journal = Journal(folder)
    store = replace(create_aggregating_store("totals", ["id"]), compact_after=2)
    for _ in range(5):
        with journal.commit() as commit:
            store.upsert(commit, spark.range(2).withColumn("total", col("id") + 1))
        assert journal.read(store.name).count() <= 4
    assert rows(store.read(journal)) == Counter([(0, 5), (1, 10)])


@pytest.mark.parametrize(
    "crashing, visible", [(CrashAfterWriting, 2), (CrashAfterCommitting, 3)]
)
def test_crash_before_or_after_commit_does_not_double_count(folder, crashing, visible):
    topic = FileBackedTopic(folder)
    job = topic.run(ClusterSizeJob(folder), make_records(0, 1))
    with pytest.raises(StreamingQueryException, match="crash"):
        topic.run(
            type("Crashing", (crashing, ClusterSizeJob), {})(folder), make_records(1, 2)
        )
    assert rows(job.results(), "cluster_size") == {(visible,): 1}
    assert rows(topic.run(job, make_records(3)).results(), "cluster_size") == {(4,): 1}


@pytest.mark.parametrize("crashing", [CrashAfterWriting, CrashAfterCommitting])
@pytest.mark.parametrize("job_type", [WatermarkCountJob, SuppressedCountJob])
def test_open_windows_survive_crash_before_or_after_commit(folder, job_type, crashing):
    first, second, closing = (
        record(n, value=make_payload("one"), at=ts)
        for n, ts in enumerate([100, 101, 109])
    )
    topic = FileBackedTopic(folder)
    job = topic.run(job_type(folder), [first])
    with pytest.raises(StreamingQueryException, match="crash"):
        topic.run(type("Crashing", (crashing, job_type), {})(folder), [second])
    assert rows(topic.run(job, [closing]).results(), "window_start_ms", "cnt") == {
        (100_000, 2): 1
    }


def test_simulated_crash_writes_batch_without_committing(spark, folder):
    offset_sum = spark.sparkContext.accumulator(0)
    job = TransformJob(
        folder,
        lambda df: df.select(udf(offset_sum.add)("record_offset").alias("nothing")),
    )
    crash_before_next_commit(job, FileBackedTopic(folder).deliver(make_records(5)))
    assert (
        offset_sum.value == 5
        and (job.checkpoint / "offsets/0").exists()
        and job.next_batch() == 0
    )


def test_deduplication_is_exact_regardless_of_delivery_order(folder):
    offset_batches = [
        [63, 64, 2**40],
        [0, 63, 63, -1],
        [2**40 + 1],
        [2**40 + 1, 127, -1, -64],
    ]
    batches = (
        [record(offset, arrived=0) for offset in offsets] for offsets in offset_batches
    )
    job = FileBackedTopic(folder).run(
        TransformJob(folder), *batches, [record(63, partition=1)]
    )
    expected = [(0, offset) for offset in set().union(*offset_batches)] + [(1, 63)]
    assert rows(job.results(), "partition_id", "record_offset") == Counter(expected)


def test_job_leaves_session_config_unchanged(spark, folder):
    original_conf = spark.conf.getAll
    FileBackedTopic(folder).run(ClusterSizeJob(folder), make_records(0))
    assert (
        spark.conf.getAll == original_conf
        and "spark.sql.streaming.stateStore.providerClass" not in original_conf
    )


@pytest.mark.parametrize(
    "cut, in_order", [(by_offset, sorted), (by_arrival, partial(sorted, reverse=True))]
)
def test_replay_delivers_all_records_in_order_and_removes_staging_files(
    spark, folder, cut, in_order
):
    job, delivered = TransformJob(folder), []
    for topic in replay(
        create_records_df(spark, [record(n, arrived=-n) for n in range(30)]),
        cut,
        instalments=3,
    ):
        job.run(topic)
        delivered += in_order(
            {offset for (offset,) in rows(job.results(), "record_offset")}
            - set(delivered)
        )
    assert delivered == in_order(range(30)) and job.journal.next_number() == 3
    assert not create_run_folder(spark, "any").parent.glob("weirline-replay-*")


def test_run_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_run_folder(spark, "job")
    second = create_run_folder(spark, "job")
    assert first.uri != second.uri and first.parent.uri == spark.conf.get(
        "spark.checkpoint.dir"
    )
