"""Write recoverable failures to an error store and model how restarts and rollbacks affect it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, max_by, struct, when

from weirline.functions.text import add_prefix
from weirline.operators.calls import FATAL, OK, RECOVERABLE
from weirline.operators.routing import stop_on_fatal
from weirline.operators.stores import STORE_KEY, to_store_entries
from weirline.plans.joins import broadcast_if_small
from weirline.plans.ordering import offset_order
from weirline.plans.scans import with_running_aggregates
from weirline.plans.shapes import union_optional
from weirline.records import POSITION

# Key and value prefixes that identify recovered and rolled-back failures.
RECOVERED_PREFIX = "n"
ROLLED_BACK_PREFIX = "de"


def with_recovered_results(
    call_results: DataFrame, prefix: str = RECOVERED_PREFIX
) -> DataFrame:
    """Add ``result_key`` and set ``result_value``, falling back to the prefixed input for recoverable failures.

    Their outcome becomes ``recovered``. A fatal outcome fails the write.
    """
    is_success = col("outcome") == OK
    result_columns = {
        "result_key": when(is_success, col("record_key")).otherwise(
            add_prefix(prefix, "record_key")
        ),
        "result_value": when(is_success, col("result_value")).otherwise(
            add_prefix(prefix, "record_value")
        ),
        "outcome": when(is_success, OK).otherwise("recovered"),
    }
    return stop_on_fatal(call_results).withColumns(result_columns)


def build_error_store_entries(
    call_results: DataFrame, prefix: str = RECOVERED_PREFIX
) -> DataFrame:
    """Build an error store entry for each recoverable failure."""
    failures = call_results.filter(col("outcome") == RECOVERABLE)
    return to_store_entries(
        failures, add_prefix(prefix, "record_key"), add_prefix(prefix, "record_value")
    )


def summarize_partition_progress(
    call_results: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Return each partition's first offset (``drain_offset``) and first fatal call, if any, within one job run.

    The fatal call is described by ``stop_offset``, ``error_class`` and ``error_message``.
    ``new`` flags partitions that are absent from ``previous_state``.
    """
    offset = col("record_offset")
    fatal_error = struct("stop_offset", "error_class", "error_message")
    progress = call_results.withColumns(
        {"drain_offset": offset, "stop_offset": when(col("outcome") == FATAL, offset)}
    )
    return (
        union_optional(progress, previous_state)
        .groupBy("partition_id")
        .agg(
            F.min("drain_offset").alias("drain_offset"),
            F.min(when(col("stop_offset").isNotNull(), fatal_error)).alias("stop"),
            every(offset.isNotNull()).alias("new"),
        )
        .select("partition_id", "drain_offset", "stop.*", "new")
    )


def build_rollback_markers(
    records: DataFrame, fatal_calls: DataFrame, prefix: str = ROLLED_BACK_PREFIX
) -> DataFrame:
    """Build the marker entry that each fatal call wrote before it was rolled back."""
    return fatal_calls.join(records, list(POSITION)).select(
        *POSITION,
        "attempt",
        "error_class",
        add_prefix(prefix, "record_key").alias("marker_key"),
        add_prefix(prefix, "record_value").alias("marker_value"),
    )


def drain_at_restarts(
    call_results: DataFrame, existing_entries: DataFrame, prefix: str = RECOVERED_PREFIX
) -> DataFrame:
    """Return the error store entries, each with the ``drain_offset`` before which it was read and deleted.

    A partition drains its store at its first record and at every record with ``calls`` > 1,
    since a fatal call restarts the job there. An entry is therefore retained until the next
    such record, and ``drain_offset`` is null for entries that are still stored at the end.
    """
    is_restart = col("calls") > 1
    is_recoverable = col("outcome") == RECOVERABLE
    next_restart = {"drain_offset": (F.min, when(is_restart, col("record_offset")))}
    events = call_results.filter(is_restart | is_recoverable)
    new_entries = (
        with_running_aggregates(
            events,
            ["partition_id"],
            offset_order().reversed(),
            next_restart,
            exclusive=True,
        )
        .filter(is_recoverable)
        .groupBy(
            "partition_id",
            "drain_offset",
            add_prefix(prefix, "record_key").alias("store_key"),
        )
        .agg(
            max_by(add_prefix(prefix, "record_value"), "record_offset").alias(
                "store_value"
            )
        )
    )
    first_drain_offsets = broadcast_if_small(
        call_results.groupBy("partition_id").agg(
            F.min("record_offset").alias("drain_offset")
        )
    )
    return union_optional(
        new_entries,
        existing_entries.select(*STORE_KEY, "store_value").join(
            first_drain_offsets, "partition_id", "left"
        ),
    )
