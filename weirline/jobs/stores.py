"""Jobs on per-partition keyed state stores: latest values, failure recovery, drains, rollbacks and sequence numbers."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from weirline.jobs.routing import load_call_log, load_streamed_calls
from weirline.operators import recovery
from weirline.operators.calls import FATAL
from weirline.operators.stores import load_saved_store
from weirline.records import KEY_AND_VALUE, POSITION
from weirline.sources.folders import create_run_folder
from weirline.sources.replay import by_offset, replay_table
from weirline.sources.tables import read_records, read_table, write_table
from weirline.streaming.drills import crash_before_next_commit
from weirline.streaming.stores import (
    CounterJob,
    ErrorStoreJob,
    LatestValueJob,
    RecoveryJob,
    StoreSizeJob,
)

LATEST_STORE = "latest"
ERROR_STORE = "errors"


def state_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the input's inserts, updates and deletes into the saved latest-value store, across a restart."""
    job = LatestValueJob(create_run_folder(spark, "latest-values"))
    job.load(
        load_saved_store(read_table(spark, sf_dir, "stored_entries"), LATEST_STORE)
    )
    job.run_after_each(_replay_in_offset_order(spark, sf_dir, restarts=1))
    return job.results()


def state_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the exact key count of each partition's state store after each record."""
    job = StoreSizeJob(create_run_folder(spark, "store-sizes"))
    job.run_after_each(_replay_in_offset_order(spark, sf_dir))
    return job.results()


def stateful_counter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number records by the size of their partition's key set, dropping at multiples of three and flushing at ten.

    A crash is injected between the second batch's writes and its commit. The job resumes from the restored key sets.
    """
    job = CounterJob(create_run_folder(spark, "counter"))
    for run_index, stream in enumerate(
        _replay_in_offset_order(spark, sf_dir, restarts=1)
    ):
        if run_index == 1:
            crash_before_next_commit(job, stream)
        job.run(stream)
    return job.results()


def error_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the value of each key's latest recoverable failure in a state store instead of a dead-letter topic."""
    job = ErrorStoreJob(
        create_run_folder(spark, "error-store"),
        load_streamed_calls(spark, sf_dir).first_non_fatal_call,
    )
    job.run_after_each(_replay_in_offset_order(spark, sf_dir))
    return job.results()


def recovery_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save recoverable failures in the error stores. Any other failure rolls back and stops its partition."""
    job = RecoveryJob(
        create_run_folder(spark, "recovery"),
        load_streamed_calls(spark, sf_dir).numbered_call,
    )
    job.load(load_saved_store(read_table(spark, sf_dir, "stored_entries"), ERROR_STORE))
    job.run_after_each(_replay_in_offset_order(spark, sf_dir))
    return job.results()


def recovery_second_start(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restart the recovery job after fatal errors, and list drained entries, stored entries and pending records.

    The restarted job restores its state from the job folder alone and receives no new input.
    """
    folder = create_run_folder(spark, "restarted-recovery")
    call = load_streamed_calls(spark, sf_dir).numbered_call
    initial_job = RecoveryJob(folder, call)
    restarted_job = RecoveryJob(folder, call)
    initial_job.load(
        load_saved_store(read_table(spark, sf_dir, "stored_entries"), ERROR_STORE)
    )
    initial_job.run_after_each(_replay_in_offset_order(spark, sf_dir))
    restarted_job.resume()

    def to_report(df: DataFrame, status: str, *columns: str) -> DataFrame:
        projected = df.select("partition_id", lit(status), *columns)
        return projected.toDF(
            "partition_id", "status", "out_key", "source_offset", "out_value"
        )

    entry_columns = ("store_key", "source_offset", "store_value")
    return (
        to_report(
            restarted_job.drained().filter(col("start_no") == restarted_job.start_no),
            "drained",
            *entry_columns
        )
        .union(to_report(restarted_job.results(), "stored", *entry_columns))
        .union(
            to_report(
                restarted_job.waiting(),
                "waiting",
                "record_key",
                "record_offset",
                "record_value",
            )
        )
    )


def recovered_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every call's result to a topic, with a marked fallback in place of each recoverable failure."""
    call_results = load_call_log(spark, sf_dir).first_non_fatal_call(
        read_records(spark, sf_dir, *KEY_AND_VALUE)
    )
    recovered = recovery.with_recovered_results(call_results)
    results = recovered.select(
        *POSITION, "outcome", "calls", "result_key", "result_value"
    )
    return write_table(results, create_run_folder(spark, "recovered-results"))


def rollback_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write an audit table of the store entries that were created by fatal calls and then rolled back."""
    fatal_calls = (
        load_call_log(spark, sf_dir).failures_met(FATAL).filter(col("outcome") == FATAL)
    )
    markers = recovery.build_rollback_markers(
        read_records(spark, sf_dir, *KEY_AND_VALUE), fatal_calls
    )
    return write_table(markers, create_run_folder(spark, "rollback-audit"))


def restart_drains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the entries drained from the error store each time the recovery job starts. Other entries remain stored."""
    call_results = load_call_log(spark, sf_dir).first_non_fatal_call(
        read_records(spark, sf_dir, *KEY_AND_VALUE)
    )
    entries = recovery.drain_at_restarts(
        call_results,
        load_saved_store(read_table(spark, sf_dir, "stored_entries"), ERROR_STORE),
    )
    status = when(col("drain_offset").isNull(), "stored").otherwise("drained")
    output = write_table(
        entries.withColumn("fate", status), create_run_folder(spark, "drains"), ["fate"]
    )
    return output.filter(col("fate") == "drained").drop("fate")


def _replay_in_offset_order(
    spark: SparkSession, sf_dir: str, restarts: int = 0
) -> Iterator[DataFrame]:
    return replay_table(
        spark, sf_dir, "input_records", (*POSITION, *KEY_AND_VALUE), by_offset, restarts
    )
