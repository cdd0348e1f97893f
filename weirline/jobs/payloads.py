"""Jobs that validate, parse, profile, re-key, explode and branch records by their content."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    json_object_keys,
    json_tuple,
    octet_length,
    struct,
    when,
)

from weirline.functions import payload
from weirline.functions.headers import has_header
from weirline.operators import payloads, transforms
from weirline.records import (
    CATEGORY_FIELD,
    CAUSE_HEADER,
    KEY_AND_VALUE,
    MESSAGE_FIELD,
    ORIGINAL_KEY_FIELD,
    POSITION,
)
from weirline.sources.folders import create_run_folder
from weirline.sources.tables import read_records, read_table, stream_table, write_table
from weirline.streaming.topics import RekeyJob, TransformJob


def payload_validation(
    spark: SparkSession, sf_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate each payload, and write well-formed and quarantined records to separate table partitions.

    With ``strict``, a malformed record raises ``StoppedAtRecord`` and nothing is committed.
    """
    validated = payloads.validate(read_records(spark, sf_dir), strict=strict)
    routed = validated.withColumn(
        "route", when(col("malformed"), "quarantine").otherwise("well_formed")
    )
    output = write_table(routed, create_run_folder(spark, "validated"), ["route"])
    return output.select(*POSITION, "verdict", "malformed", "category")


def typed_payload_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract selected fields from each JSON object into a typed table. Type mismatches become null."""
    field_names = (
        CATEGORY_FIELD,
        MESSAGE_FIELD,
        ORIGINAL_KEY_FIELD,
        "ctx",
        "severity",
        "serial",
    )
    parsed = payloads.with_fields(
        read_records(spark, sf_dir, "record_value"), *field_names
    )
    fields = col("fields")
    typed = parsed.filter(fields.isNotNull()).select(
        *POSITION,
        payload.as_string(fields[CATEGORY_FIELD]).alias("category"),
        payload.as_string(fields[MESSAGE_FIELD]).alias("message"),
        payload.as_string(fields[ORIGINAL_KEY_FIELD]).alias("orig_key"),
        payload.as_string(payload.subfield(fields["ctx"], "zone")).alias("ctx_zone"),
        payload.as_integer(fields["severity"]).alias("severity"),
        payload.as_integer(fields["serial"]).alias("serial_no"),
    )
    return write_table(typed, create_run_folder(spark, "typed-payloads"))


def payload_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences of each payload field and type, to detect schema drift in producers."""
    return payloads.profile_fields(
        read_records(spark, sf_dir, "arrived_at", "record_value")
    )


def rekey_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Re-key each well-formed record by category, preserving its original key in the payload."""
    job = RekeyJob(create_run_folder(spark, "rekeyed"))
    job.run(stream_table(spark, sf_dir, "input_records"))
    rekeyed = job.results()
    return rekeyed.select(
        *POSITION,
        col("record_key").alias("new_key"),
        json_tuple("record_value", ORIGINAL_KEY_FIELD).alias("orig_key"),
        array_size(array_distinct(json_object_keys("record_value"))).alias(
            "field_count"
        ),
        col("record_value").alias("payload"),
    )


def flat_map_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each record into one record per string in its payload's ``tags``, preserving the key."""
    exploded = transforms.flat_map_values(
        read_table(spark, sf_dir, "input_records"), payloads.tags
    )
    return exploded.select(
        *POSITION, "element_no", "record_key", col("record_value").alias("new_value")
    ).distinct()


def unwrap_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set each record's key to its category and its value to its message, dropping records that lack either."""

    def extract_key_value(key: Column, value: Column) -> Column:
        return when(
            col("category").isNotNull() & col("message").isNotNull(),
            struct("category", "message"),
        )

    records = payloads.with_message(read_table(spark, sf_dir, "input_records"))
    return (
        transforms.map_or_drop(records, extract_key_value)
        .select(*POSITION, *KEY_AND_VALUE)
        .distinct()
    )


def branch_first_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route each record to the first matching branch: tombstones, large values, replayed failures or ``unit-`` keys."""
    conditions = [
        col("record_value").isNull(),
        octet_length("record_value") > 1_000,
        has_header("headers", CAUSE_HEADER),
        col("record_key").startswith("unit-"),
    ]
    job = TransformJob(
        create_run_folder(spark, "branches"),
        lambda df: transforms.branch(df, conditions),
        ["branch_no"],
    )
    job.run(stream_table(spark, sf_dir, "input_records"))
    return job.results().select(*POSITION, "branch_no", *KEY_AND_VALUE)
