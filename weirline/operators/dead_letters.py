"""Inspect, group and redrive the records of a dead-letter topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    format_string,
    posexplode,
    regexp_replace,
    trim,
    unix_millis,
)

from weirline.functions.headers import causes, last_cause, without_header
from weirline.operators.payloads import with_category
from weirline.records import CAUSE_HEADER, KEY_AND_VALUE, POSITION, RECORD_COLUMNS

LETTER_POSITION = ("letter_partition", "letter_offset")

# Log line for one failure cause. The arguments are the dead letter's key, its value and the cause.
CAUSE_LOG_FORMAT = "got error event - %s : %s : %s"


def cause_lines(letters: DataFrame) -> DataFrame:
    """Explode dead letters into one row per cause, with ``cause_no``, ``cause`` and ``log_line``."""
    exploded = letters.select(
        "*", posexplode(causes("headers")).alias("cause_no", "cause")
    )
    log_line = format_string(CAUSE_LOG_FORMAT, *KEY_AND_VALUE, "cause")
    return exploded.withColumns(
        {"cause_no": col("cause_no") + 1, "log_line": log_line}
    ).drop("headers")


def cause_pattern(cause: Column) -> Column:
    """Mask numbers and normalize whitespace in a cause, so that occurrences of the same error match."""
    return trim(
        regexp_replace(regexp_replace(cause, "[0-9]+", "#"), r"[ \t\r\n]+", " ")
    )


def cluster_letters(letters: DataFrame) -> DataFrame:
    """Return dead-letter counts, distinct key counts and arrival ranges by category and latest cause pattern."""
    pattern = cause_pattern(last_cause("headers")).alias("cause_pattern")
    categorized = (
        with_category(letters)
        .select(*POSITION, "record_key", "arrived_at", "category", pattern)
        .distinct()
    )
    return categorized.groupBy("category", "cause_pattern").agg(
        count("*").alias("letter_count"),
        count_distinct("record_key").alias("key_count"),
        unix_millis(F.min("arrived_at")).alias("first_arrived_ms"),
        unix_millis(F.max("arrived_at")).alias("last_arrived_ms"),
    )


def select_letters_to_redrive(letters: DataFrame) -> DataFrame:
    """Return the dead letters not superseded by a later replay, with their cause headers removed.

    Redriven records get new positions, so the position columns are renamed to ``letter_partition`` and ``letter_offset``.
    """
    replays = letters.filter(col("prior_offset") < col("record_offset"))
    superseded = replays.select(
        "partition_id", col("prior_offset").alias("record_offset")
    ).distinct()
    latest = (
        letters.select(*RECORD_COLUMNS)
        .distinct()
        .join(superseded, list(POSITION), "left_anti")
    )
    renamed = latest.withColumnsRenamed(dict(zip(POSITION, LETTER_POSITION)))
    return renamed.withColumn("headers", without_header("headers", CAUSE_HEADER))
