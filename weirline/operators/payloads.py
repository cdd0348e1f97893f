"""Validate, enrich and profile the JSON payloads of records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    inline,
    lit,
    struct,
    transform,
    unix_millis,
    when,
)

from weirline.functions import payload
from weirline.operators.transforms import select_with_identity
from weirline.plans.shapes import cut_lineage, with_column_computed_once
from weirline.records import (
    ARRIVAL_ORDER,
    CATEGORY_FIELD,
    MESSAGE_FIELD,
    ORIGINAL_KEY_FIELD,
)
from weirline.stops import raise_at_record


def with_fields(records: DataFrame, *field_names: str) -> DataFrame:
    """Parse the named payload fields into a ``fields`` column, which is null unless the value is a JSON object."""
    return with_column_computed_once(
        records, "fields", payload.read_fields(col("record_value"), *field_names)
    )


def with_category(records: DataFrame) -> DataFrame:
    """Add ``category`` and ``malformed``.

    A value is malformed unless it is a JSON object whose category is a string, null or absent.
    ``category`` is null unless it is a string.
    """
    raw_category = col("fields")[CATEGORY_FIELD]
    category = payload.as_string(raw_category)
    is_malformed = col("fields").isNull() | (
        raw_category.isNotNull() & category.isNull()
    )
    parsed = with_fields(records, CATEGORY_FIELD)
    return parsed.withColumns({"category": category, "malformed": is_malformed}).drop(
        "fields"
    )


def with_message(records: DataFrame) -> DataFrame:
    """Add the payload's ``category`` and ``message``, each null unless it is a JSON string."""
    fields = col("fields")
    string_columns = {
        "category": payload.as_string(fields[CATEGORY_FIELD]),
        "message": payload.as_string(fields[MESSAGE_FIELD]),
    }
    return (
        with_fields(records, CATEGORY_FIELD, MESSAGE_FIELD)
        .withColumns(string_columns)
        .drop("fields")
    )


def select_categorized(records: DataFrame, *columns: str) -> DataFrame:
    """Select the identity columns, ``category`` and ``columns`` of records that have a category, dropping the payload."""
    parsed = records if _is_preparsed(records) else with_category(records)
    return select_with_identity(
        parsed.filter(col("category").isNotNull()), "category", *columns
    )


def digested(records: DataFrame) -> DataFrame:
    """Select the columns used for counting: identity, timestamps, ``category``, ``malformed`` and ``malformed_value``.

    ``malformed_value`` retains invalid payloads for diagnostics. Pre-parsed records are returned
    unchanged, so a table can be parsed before it is staged.
    """
    if _is_preparsed(records):
        return records
    malformed_value = when(col("malformed"), col("record_value")).alias(
        "malformed_value"
    )
    return select_with_identity(
        with_category(records),
        *ARRIVAL_ORDER,
        "created_at",
        "category",
        "malformed",
        malformed_value
    )


def _is_preparsed(records: DataFrame) -> bool:
    return "malformed_value" in records.columns


def with_verdict(records: DataFrame) -> DataFrame:
    """Add ``verdict``, the payload's validation error or ``ok``, to the output of :func:`with_category`."""
    value = col("record_value")
    verdict = (
        when(col("category").isNotNull(), "ok")
        .when(~col("malformed"), "no_category")
        .when(value.isNull(), "null_value")
        .when(~payload.is_json(value), "not_json")
        .when(value.rlike(r"\A\s*\{"), "bad_category")
        .otherwise("not_object")
    )
    return records.withColumn("verdict", verdict)


def validate(records: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add ``category``, ``malformed`` and ``verdict``. In ``strict`` mode a malformed record fails the write."""
    validated = with_verdict(with_category(records))
    if strict:
        verdict = col("verdict")
        return validated.withColumn(
            "verdict",
            when(col("malformed"), raise_at_record(verdict)).otherwise(verdict),
        )
    return validated


def keeping_original_key(key: Column, value: Column) -> Column:
    """Return the payload with the original record key added as a field."""
    return payload.put_field(value, ORIGINAL_KEY_FIELD, key)


def tags(key: Column, value: Column) -> Column:
    """Extract the payload's ``tags`` array, replacing non-string elements with null."""
    return transform(
        payload.as_elements(payload.read_fields(value, "tags")["tags"]),
        payload.as_string,
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Return the count, share and first arrival time of JSON objects per top-level field name and type."""

    def describe_field(entry: Column) -> Column:
        return struct(
            entry["name"].alias("field_name"),
            payload.json_type(entry["field"]).alias("json_type"),
        )

    field_types = transform(payload.all_fields(col("record_value")), describe_field)
    # Append a null sentinel to each object's fields to count the objects in the same pass.
    counts = cut_lineage(
        records.select("arrived_at", inline(array_append(field_types, lit(None))))
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("record_count"),
            unix_millis(F.min("arrived_at")).alias("first_arrived_ms"),
        )
    )
    object_count = (
        counts.filter(col("field_name").isNull()).agg(F.max("record_count")).scalar()
    )
    return counts.filter(col("field_name").isNotNull()).select(
        "field_name",
        "json_type",
        "record_count",
        (col("record_count") / object_count).alias("record_share"),
        "first_arrived_ms",
    )
