"""Jobs that route each record by the outcome of an application call. Calls are replayed from the failure log."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    count_if,
    lit,
    md5,
    substring,
    when,
)

from weirline.functions.headers import header_count, last_cause
from weirline.operators import hierarchy
from weirline.operators.call_log import CallLog, StreamedCalls
from weirline.operators.calls import OK, RECOVERABLE
from weirline.operators.payloads import with_category, with_message
from weirline.operators.routing import (
    Routes,
    find_first_fatal_records,
    raise_if_stopped,
    route,
    with_reached,
)
from weirline.records import (
    DEAD_LETTER_TOPIC,
    KEY_AND_VALUE,
    POSITION,
    POSITION_KEY,
    SUCCESS_TOPIC,
)
from weirline.sources.folders import create_run_folder
from weirline.sources.replay import by_offset, replay_table
from weirline.sources.tables import read_records, read_table, write_table
from weirline.stops import StoppedAtRecord
from weirline.streaming.deployment import Deployment
from weirline.streaming.routing import FailureRateJob, RoutingJob

log = logging.getLogger(__name__)

PARKED_TOPIC = "parked"
SIMULATED_FAILURE_RATE = 0.33


def load_call_log(spark: SparkSession, sf_dir: str) -> CallLog:
    """Build the call log for the input topic from the application's recorded failures."""
    return CallLog.classify(
        read_table(spark, sf_dir, "call_failures"),
        read_table(spark, sf_dir, "error_classes"),
    )


def load_streamed_calls(spark: SparkSession, sf_dir: str) -> StreamedCalls:
    """Load the call log and prepare it for per-batch lookups in a streaming job."""
    return StreamedCalls(
        load_call_log(spark, sf_dir), create_run_folder(spark, "failures")
    )


def classify_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each record's first call as ok, recoverable or fatal. An error subclass is treated as its base class."""
    call_results = load_call_log(spark, sf_dir).first_call(
        read_records(spark, sf_dir, *POSITION)
    )
    return call_results.select(*POSITION, "outcome", "error_class", "error_message")


def error_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route successes and dead letters exactly once. A fatal error stops the job; the restart retries the call."""
    calls = load_streamed_calls(spark, sf_dir)
    folder = create_run_folder(spark, "routing")
    routed = _route_with_restart(
        replay_table(spark, sf_dir, "input_records", restarts=1),
        RoutingJob(folder, calls.first_call),
        RoutingJob(folder, calls.first_non_fatal_call),
    )
    return routing_report(routed)


def poison_record_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume by dead-lettering poison records (fatal on every replay), and count all input records by outcome."""
    calls = load_streamed_calls(spark, sf_dir)
    folder = create_run_folder(spark, "poison-resume")
    routed = _route_with_restart(
        replay_table(spark, sf_dir, "input_records", restarts=1),
        RoutingJob(folder, calls.first_call),
        RoutingJob(folder, calls.first_call, Routes(dead_letter_fatal=True)),
    )
    return routed.groupBy("partition_id", "outcome", "topic").agg(
        count("*").alias("record_count"),
        F.min("record_offset").alias("min_offset"),
        F.max("record_offset").alias("max_offset"),
    )


def fail_fast_stop(
    spark: SparkSession, sf_dir: str, *, strict: bool = False
) -> DataFrame:
    """Route each partition up to its first fatal record, and report its stop offset and output counts.

    The first fatal error is logged with its position. With ``strict`` it is also raised, after the output is written.
    """
    calls = load_call_log(spark, sf_dir)
    folder = create_run_folder(spark, "fail-fast")
    positions = read_records(spark, sf_dir, *POSITION)
    fatal_records = write_table(
        find_first_fatal_records(calls.first_call(positions)), folder / "stops"
    )
    routable = (
        with_reached(read_table(spark, sf_dir, "input_records"), fatal_records)
        .filter("reached")
        .drop("reached")
    )
    call_results = calls.first_call(routable.dropDuplicates(list(POSITION_KEY)))
    routed = write_table(route(call_results), folder / "topics", ["topic"])
    try:
        raise_if_stopped(fatal_records)
    except StoppedAtRecord as exc:
        log.error("%s; every partition's stop is in %s", exc, (folder / "stops").uri)
        if strict:
            raise

    output_counts = routed.groupBy("partition_id").agg(
        count_if(col("topic") == SUCCESS_TOPIC).alias("success_count"),
        count_if(col("topic") == DEAD_LETTER_TOPIC).alias("dead_letter_count"),
    )
    return (
        positions.groupBy("partition_id")
        .count()
        .join(fatal_records, "partition_id", "left")
        .join(output_counts, "partition_id", "left")
        .fillna({"success_count": 0, "dead_letter_count": 0})
        .withColumn(
            "unreached_count",
            col("count") - col("success_count") - col("dead_letter_count"),
        )
        .drop("count")
    )


def retry_until_settled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retry recoverable failures without limit, until each record succeeds or is parked after a fatal error."""
    final_calls = load_call_log(spark, sf_dir).first_settled_call(
        read_records(spark, sf_dir)
    )
    routed = route(
        final_calls, Routes(dead_letter_topic=PARKED_TOPIC, dead_letter_fatal=True)
    )
    output = write_table(routed, create_run_folder(spark, "retries"), ["topic"])
    return output.select(
        *POSITION, col("topic").alias("outcome"), "calls", "last_error_class"
    )


def retry_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the calls made and records recovered per category with unlimited retries, to help set a retry budget."""
    records = (
        with_category(read_table(spark, sf_dir, "input_records"))
        .select(*POSITION, "category")
        .distinct()
    )
    succeeded = col("outcome") == OK
    return (
        load_call_log(spark, sf_dir)
        .first_settled_call(records)
        .groupBy("category")
        .agg(
            count("*").alias("record_count"),
            F.sum("calls").alias("call_count"),
            F.max("calls").alias("most_calls"),
            count_if(succeeded & (col("calls") > 1)).alias("saved_count"),
            count_if(~succeeded).alias("parked_count"),
        )
    )


def publish_route_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and route the outbox, consume the dead letters, and report each message's destination topic.

    The deployment runs twice; the second run produces no new output.
    """
    outbox = read_table(spark, sf_dir, "outbox_messages")
    deployment = Deployment(create_run_folder(spark, "deployment"), stand_in_call)
    deployment.run(outbox)
    deployment.run(outbox)
    routed = with_message(deployment.router.results()).withColumnRenamed(
        "message", "message_text"
    )
    report = routed.join(
        deployment.causes().select("message_id", "cause"), "message_id", "left"
    )
    return report.select(
        "message_id", "topic", "record_key", "category", "message_text", "cause"
    )


def failure_rate_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each category's first-call failure rate over one-minute event-time windows."""
    job = FailureRateJob(
        create_run_folder(spark, "failure-rates"),
        load_streamed_calls(spark, sf_dir).first_call,
        inputs=(),
    )
    columns = (*POSITION, "created_at", "record_value")
    job.run_after_each(replay_table(spark, sf_dir, "input_records", columns, by_offset))
    return job.results()


def failures_by_ancestor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll failures up the class hierarchy, to show how many each base class would catch if it were recoverable."""
    return hierarchy.count_failures_by_ancestor(
        read_table(spark, sf_dir, "call_failures"),
        read_table(spark, sf_dir, "error_classes"),
    )


def stand_in_call(records: DataFrame) -> DataFrame:
    """Simulate a call for testing a deployment: about a third of message IDs, chosen by hash, fail recoverably."""
    message_id = col("message_id").cast("string")
    digest = md5(concat(lit("recoverable:"), message_id))
    should_fail = (
        conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32
        < SIMULATED_FAILURE_RATE
    )
    return records.withColumns(
        {
            "outcome": when(should_fail, RECOVERABLE).otherwise(OK),
            "result_value": when(~should_fail, col("record_value")),
            "error_class": when(should_fail, "IllegalStateException"),
            "error_message": when(should_fail, concat(lit("tr exc "), message_id)),
        }
    )


def _route_with_restart(
    streams: Iterable[DataFrame], initial_job: RoutingJob, restarted_job: RoutingJob
) -> DataFrame:
    """Run ``initial_job`` until a fatal error stops it, then resume from its checkpoint with ``restarted_job``."""
    job = initial_job
    for stream in streams:
        try:
            job.run(stream)
        except StoppedAtRecord as exc:
            log.warning("%s; restarting", exc)
            job = restarted_job
            job.run(stream)
    return job.results()


def routing_report(routed: DataFrame) -> DataFrame:
    """Return each routed record with its topic, header count and, for dead letters, last cause."""
    return routed.select(
        *POSITION,
        "topic",
        *KEY_AND_VALUE,
        header_count("headers").alias("header_count"),
        when(col("topic") == DEAD_LETTER_TOPIC, last_cause("headers")).alias("cause"),
    )
