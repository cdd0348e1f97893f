"""Route records to the success or dead-letter topic based on their call outcome."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from weirline.functions.headers import append_header
from weirline.operators.calls import FATAL, OK
from weirline.plans.joins import broadcast_if_small
from weirline.records import CAUSE_HEADER, DEAD_LETTER_TOPIC, SUCCESS_TOPIC
from weirline.stops import StoppedAtRecord, raise_at_record


@dataclass(frozen=True)
class Routes:
    """Destination topics for call outcomes. A fatal outcome stops the job unless ``dead_letter_fatal`` is set."""

    success_topic: str = SUCCESS_TOPIC
    dead_letter_topic: str = DEAD_LETTER_TOPIC
    dead_letter_fatal: bool = False


def stop_on_fatal(call_results: DataFrame) -> DataFrame:
    """Make the ``outcome`` column raise an error, failing the write, when it is evaluated for a fatal call."""
    outcome = col("outcome")
    return call_results.withColumn(
        "outcome",
        when(outcome == FATAL, raise_at_record(col("error_class"))).otherwise(outcome),
    )


def route(call_results: DataFrame, routes: Routes = Routes()) -> DataFrame:
    """Add each record's destination ``topic``, so a single write covers all routes without repeating the call.

    Successful records take the call result as their value. Dead letters keep their original value
    and have a header with the error message appended.
    """
    if not routes.dead_letter_fatal:
        call_results = stop_on_fatal(call_results)
    is_success = col("outcome") == OK
    headers_with_cause = append_header("headers", CAUSE_HEADER, col("error_message"))
    output_columns = {
        "topic": when(is_success, routes.success_topic).otherwise(
            routes.dead_letter_topic
        ),
        "record_value": when(is_success, col("result_value")).otherwise(
            col("record_value")
        ),
        "headers": when(is_success, col("headers")).otherwise(headers_with_cause),
    }
    return call_results.withColumns(output_columns).drop(
        "result_value", "error_class", "error_message"
    )


def find_first_fatal_records(call_results: DataFrame) -> DataFrame:
    """Return the ``stop_offset``, ``error_class`` and ``error_message`` of each partition's first fatal record."""
    fatal_error = struct(
        col("record_offset").alias("stop_offset"), "error_class", "error_message"
    )
    fatal_calls = call_results.filter(col("outcome") == FATAL)
    return (
        fatal_calls.groupBy("partition_id")
        .agg(F.min(fatal_error).alias("stop"))
        .select("partition_id", "stop.*")
    )


def with_reached(records: DataFrame, stopped_partitions: DataFrame) -> DataFrame:
    """Add ``reached``, which is true if the record precedes its partition's ``stop_offset`` or there is none."""
    stop_offset = col("stop_offset")
    joined = records.join(
        broadcast_if_small(stopped_partitions.select("partition_id", "stop_offset")),
        "partition_id",
        "left",
    )
    return joined.withColumn(
        "reached", stop_offset.isNull() | (col("record_offset") < stop_offset)
    ).drop("stop_offset")


def raise_if_stopped(stopped_partitions: DataFrame) -> None:
    """Raise :class:`StoppedAtRecord` for the stopped partition with the lowest ID, if any."""
    first_stopped = stopped_partitions.orderBy("partition_id").first()
    if first_stopped is not None:
        raise StoppedAtRecord(
            first_stopped.partition_id,
            first_stopped.stop_offset,
            first_stopped.error_class,
        )
