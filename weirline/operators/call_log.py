"""Replay calls from a failure log. A call with no log entry is treated as a success that returned its input."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lead, lit, pmod, shiftright, when

from weirline.operators.calls import FATAL, OK, RECOVERABLE
from weirline.operators.hierarchy import find_caught_classes
from weirline.plans.joins import likely_matches
from weirline.plans.ordering import offset_order
from weirline.records import POSITION, POSITION_KEY
from weirline.sources.folders import Folder

RECOVERABLE_BASES = ("IllegalStateException",)
# Parquet skips pages using min/max statistics, so small pages reduce the data scanned for a small batch.
PAGE_ROWS = 256
# Maximum number of offset ranges pushed down to the scan per batch. Beyond this, partitions share ranges.
PUSHED_RANGES = 256
# Failures are filtered by offset span. An average partition's offsets in a batch are split into up to this many spans.
SPANS_PER_PARTITION = 64


@dataclass(frozen=True)
class CallLog:
    """Failures keyed by position and ``attempt``, each with its ``outcome``, ``error_class`` and ``error_message``."""

    failures: DataFrame

    @classmethod
    def classify(
        cls,
        failures: DataFrame,
        classes: DataFrame,
        bases: Sequence[str] = RECOVERABLE_BASES,
    ) -> "CallLog":
        """Mark a failure recoverable if its class is in ``bases`` or extends one per ``classes``, otherwise fatal."""
        recoverable_classes = find_caught_classes(classes, bases).withColumn(
            "outcome", lit(RECOVERABLE)
        )
        valid_failures = failures.filter(col("attempt") >= 1).select(
            *POSITION, "attempt", "error_class", "error_message"
        )
        return cls(
            valid_failures.join(recoverable_classes, "error_class", "left").fillna(
                {"outcome": FATAL}
            )
        )

    def first_call(self, records: DataFrame) -> DataFrame:
        """Return each record with the outcome of its first call."""
        first_failures = self.failures.filter(col("attempt") == 1).drop("attempt")
        return _with_outcomes(
            records, first_failures.dropDuplicates(list(POSITION_KEY))
        )

    def first_non_fatal_call(self, records: DataFrame) -> DataFrame:
        """Return each record's final call, assuming the job restarts after every fatal failure."""
        return _resolve_final_calls(records, self.failures_met(FATAL), FATAL)

    def first_settled_call(self, records: DataFrame) -> DataFrame:
        """Return each record's final call, assuming recoverable failures are retried indefinitely."""
        return _resolve_final_calls(
            records, self.failures_met(RECOVERABLE), RECOVERABLE
        )

    def failures_met(self, retry_on: str) -> DataFrame:
        """Return the failures that are reachable when records are retried only on outcome ``retry_on``.

        Attempt n is reached if and only if all n - 1 earlier attempts had that outcome, so a single sort of
        the log replaces any number of retry passes. ``is_last`` marks a record's last failure.
        """
        attempt = col("attempt")
        should_retry = col("outcome") == retry_on
        attempt_window = Window.partitionBy(*POSITION_KEY).orderBy("attempt")
        prior_retries = count_if(should_retry).over(
            attempt_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        next_attempt_fails = (lead(attempt).over(attempt_window) - 1).eqNullSafe(
            attempt
        )
        flags = {
            "reached": prior_retries == attempt - 1,
            "is_last": ~(should_retry & next_attempt_fails),
        }
        deduplicated = self.failures.repartition(*POSITION_KEY).distinct()
        return deduplicated.withColumns(flags).filter("reached").drop("reached")


class StreamedCalls:
    """Replay a ``CallLog`` for a streaming job that retries a record only after a fatal failure.

    Reachable failures are computed once and written to ``folder``, sorted by position. Each batch then reads only
    the Parquet pages within its offset ranges, and shuffles only the failures in the offset spans it overlaps.
    """

    def __init__(self, log: CallLog, folder: Folder):
        reachable_failures = log.failures_met(FATAL)
        partitioned = (
            offset_order()
            .with_block(reachable_failures)
            .repartition("partition_id", "block")
            .drop("block")
        )
        writer = partitioned.sortWithinPartitions(*POSITION).write
        writer.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(folder.uri)
        self.failures = folder.spark.read.schema(reachable_failures.schema).parquet(
            folder.uri
        )

    def first_call(self, records: DataFrame) -> DataFrame:
        """Return each record with the outcome of its first call."""
        return _with_outcomes(
            records,
            self._of(records).filter(col("attempt") == 1).drop("attempt", "is_last"),
        )

    def numbered_call(self, records: DataFrame) -> DataFrame:
        """Return each record with the outcome of the attempt given by its ``calls`` column."""
        failures = (
            self._of(records).withColumnRenamed("attempt", "calls").drop("is_last")
        )
        return _with_outcomes(records, failures, (*POSITION_KEY, "calls"))

    def first_non_fatal_call(self, records: DataFrame) -> DataFrame:
        """Return each record's final call, assuming the job restarts after every fatal failure."""
        return _resolve_final_calls(records, self._of(records), FATAL)

    def _of(self, records: DataFrame) -> DataFrame:
        min_max_aggs = (agg(name) for name in POSITION for agg in (F.min, F.max))
        ranges = (
            records.groupBy(pmod("partition_id", lit(PUSHED_RANGES)))
            .agg(*min_max_aggs, F.count("*"))
            .collect()
        )
        predicate_template = (
            "partition_id BETWEEN {1} AND {2} AND record_offset BETWEEN {3} AND {4}"
        )
        range_filter = expr(
            _any_of([predicate_template.format(*row) for row in ranges])
        )
        span = _offset_span(ranges)
        failures = self.failures.filter(range_filter).withColumn("_span", span)
        batch_records = records.withColumn("_span", span)
        return likely_matches(failures, batch_records, ["partition_id", "_span"]).drop(
            "_span"
        )


def _offset_span(ranges: Sequence[Row]) -> Column:
    """Bucket offsets into spans whose width grows with the batch size. In a small batch each offset is its own span.

    Topics deliver contiguous offsets, so a few spans are almost as selective as the batch's full set of positions.
    """
    num_records = sum(count for *_, count in ranges)
    num_partitions = sum(
        (max_id - min_id) // PUSHED_RANGES + 1 for _, min_id, max_id, *_ in ranges
    )
    records_per_span = num_records // max(1, num_partitions * SPANS_PER_PARTITION)
    return shiftright("record_offset", records_per_span.bit_length())


def _any_of(conditions: Sequence[str]) -> str:
    """Combine SQL conditions with OR, using a balanced tree to keep the expression shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    middle = len(conditions) // 2
    return f"({_any_of(conditions[:middle])}) OR ({_any_of(conditions[middle:])})"


def _resolve_final_calls(
    records: DataFrame, reachable_failures: DataFrame, retry_on: str
) -> DataFrame:
    """Add each record's final outcome, attempt count (``calls``) and most recent error (``last_error_class``)."""
    is_terminal = col("outcome") != retry_on
    last_failures = reachable_failures.filter("is_last").select(
        *POSITION,
        *(
            when(is_terminal, col(name)).alias(name)
            for name in ("outcome", "error_class", "error_message")
        ),
        when(is_terminal, col("attempt")).otherwise(col("attempt") + 1).alias("calls"),
        col("error_class").alias("last_error_class"),
    )
    return _with_outcomes(records, last_failures).fillna({"calls": 1})


def _with_outcomes(
    records: DataFrame, failures: DataFrame, keys: Sequence[str] = POSITION_KEY
) -> DataFrame:
    """Join outcomes onto records, defaulting to OK. The log is keyed by position, so ``record_value`` is optional."""
    value = (
        col("record_value")
        if "record_value" in records.columns
        else lit(None).cast("string")
    )
    joined = records.join(failures, list(keys), "left").fillna({"outcome": OK})
    result = when(col("outcome") == OK, value).alias("result_value")
    return joined.select(*records.columns, *failures.drop(*keys).columns, result)
