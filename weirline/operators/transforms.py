"""Stateless record transforms. They operate on columns, so they support both built-in expressions and UDFs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
)

from weirline.functions.text import decode_utf8, is_utf8
from weirline.plans.shapes import with_column_computed_once
from weirline.records import ARRIVAL_ORDER, KEY_AND_VALUE, get_extra_identity_columns

# A function of a record's key and value.
RecordFunction = Callable[[Column, Column], Column]


def _apply(function: RecordFunction) -> Column:
    return function(col("record_key"), col("record_value"))


def select_with_identity(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns, plus any identity columns that distinguish records at the same position."""
    selected_names = {column for column in columns if isinstance(column, str)}
    return records.select(
        *columns,
        *(
            name
            for name in get_extra_identity_columns(records.columns)
            if name not in selected_names
        )
    )


def map_values(records: DataFrame, function: RecordFunction) -> DataFrame:
    """Replace each value and keep the key."""
    return records.withColumn("record_value", _apply(function))


def select_key(records: DataFrame, function: RecordFunction) -> DataFrame:
    """Replace each key and keep the value."""
    return records.withColumn("record_key", _apply(function))


def map_or_drop(records: DataFrame, function: RecordFunction) -> DataFrame:
    """Replace key and value with the two-field struct returned by ``function``; a null struct drops the record."""
    pair = _apply(function).cast("struct<record_key: string, record_value: string>")
    mapped = with_column_computed_once(records, "_pair", pair).filter(
        col("_pair").isNotNull()
    )
    return mapped.withColumns(
        {name: col("_pair")[name] for name in KEY_AND_VALUE}
    ).drop("_pair")


def flat_map_values(records: DataFrame, function: RecordFunction) -> DataFrame:
    """Explode the array returned by ``function`` into one record per element, keeping the key.

    ``element_no`` is the 1-based array index. Null elements are dropped but still count toward the index.
    ``element_path`` accumulates the index from each explode, which distinguishes values from the same record.
    """
    element_no = col("_place") + 1
    element_path = (
        array_append("element_path", element_no)
        if "element_path" in records.columns
        else array(element_no)
    )
    exploded = records.select(
        "*", posexplode(_apply(function)).alias("_place", "_element")
    )
    return (
        exploded.filter(col("_element").isNotNull())
        .withColumns(
            {
                "record_value": col("_element"),
                "element_no": element_no,
                "element_path": element_path,
            }
        )
        .drop("_place", "_element")
    )


def branch(records: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Add ``branch_no``, the index of the first matching condition, and drop unmatched records."""
    first_match = coalesce(
        *(when(condition, i) for i, condition in enumerate(conditions)),
        lit(None).cast("int")
    )
    return with_column_computed_once(records, "branch_no", first_match).filter(
        col("branch_no").isNotNull()
    )


def explode_batches(batches: DataFrame, array_column: str) -> DataFrame:
    """Explode an array of structs into one row per element, with its fields and a 1-based ``element_no``."""
    other_columns = [name for name in batches.columns if name != array_column]
    exploded = batches.select(
        *other_columns, posexplode(array_column).alias("_place", "_element")
    )
    return exploded.select(
        *other_columns, (col("_place") + 1).alias("element_no"), "_element.*"
    )


def decode_records(wire: DataFrame) -> DataFrame:
    """Decode ``key_bytes`` and ``value_bytes`` to strings, flagging invalid UTF-8."""
    key = col("key_bytes")
    value = col("value_bytes")
    decoded = {
        "record_key": decode_utf8(key),
        "record_value": decode_utf8(value),
        "key_valid": is_utf8(key),
        "value_valid": is_utf8(value),
    }
    return wire.withColumns(decoded).drop("key_bytes", "value_bytes")


def encode_records(records: DataFrame) -> DataFrame:
    """Encode key and value as the UTF-8 ``key_bytes`` and ``value_bytes`` that a broker stores."""
    encoded = {
        "key_bytes": col("record_key").cast("binary"),
        "value_bytes": col("record_value").cast("binary"),
    }
    return records.withColumns(encoded).drop(*KEY_AND_VALUE)


def deduplicate_sends(records: DataFrame) -> DataFrame:
    """Deduplicate producer retries, keeping the first arrival and adding a ``send_id``.

    A producer that retries writes the same key, value and event time under a new offset.
    The ID is a SHA-256 hash of those three, so deduplication state does not need to store the payload.
    """
    dedup_key = struct(*KEY_AND_VALUE, unix_micros("created_at").alias("created_us"))
    other_columns = [name for name in records.columns if name not in ARRIVAL_ORDER]
    return (
        records.groupBy(unhex(sha2(to_json(dedup_key), 256)).alias("send_id"))
        .agg(F.min(struct(*ARRIVAL_ORDER, *other_columns)).alias("first"))
        .select(
            "send_id", *(col("first")[name].alias(name) for name in records.columns)
        )
    )
