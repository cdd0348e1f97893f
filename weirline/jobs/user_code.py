"""Jobs built on user-defined Python code, which also serve as examples of each extension point."""

import json
import re
import uuid
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis, when

from weirline.functions.headers import header_list, last_cause
from weirline.functions.text import byte_length
from weirline.operators import transforms
from weirline.operators.call_log import CallLog, StreamedCalls
from weirline.operators.calls import OK, RECOVERABLE, make_python_call, try_map_records
from weirline.operators.clusters import BATCH_MS, CLUSTER_KEY, batch_start
from weirline.operators.folds import Fold, fold_groups
from weirline.operators.payloads import select_categorized, tags, with_category
from weirline.operators.user_code import (
    Processor,
    Transformer,
    ValueTransformer,
    append_headers,
)
from weirline.plans.shapes import cut_lineage
from weirline.records import (
    ARRIVAL_ORDER,
    CAUSE_HEADER,
    KEY_AND_VALUE,
    MESSAGE_FIELD,
    POSITION,
    POSITION_KEY,
)
from weirline.sources.folders import create_run_folder
from weirline.sources.replay import by_offset, replay_table
from weirline.sources.tables import read_records, read_table, stream_table
from weirline.streaming.routing import RoutingJob
from weirline.streaming.topics import ForEachJob, TransformJob
from weirline.streaming.user_code import UserCodeJob
from weirline.streaming.windows import KeyCountJob

INT_MAX = 2**31 - 1
CHECKSUM_BASE = 31
CHECKSUM_MODULUS = 1_000_000_007
# Log line template, formatted with the record's key and value.
RECORD_LOG_FORMAT = "GOT KEY {} and VALUE {}"
# Characters a task buffers before flushing a row group, and the number of row groups per file.
LOG_GROUP_CHARACTERS = 2**20
LOG_FILE_GROUPS = 32


def first_number(value: str | None) -> int:
    """Parse the first digit sequence in a payload's message. Raises ``ValueError`` with the failure reason."""
    try:
        # Numeric values are unused. NaN and Infinity are not valid JSON, so `int` is used to reject them.
        payload = json.loads(value, parse_int=len, parse_constant=int)
    except (TypeError, ValueError, RecursionError):
        payload = None
    if not isinstance(payload, dict):
        raise ValueError("malformed")
    if not isinstance(message := payload.get(MESSAGE_FIELD), str):
        raise ValueError("no_text")
    if not (match := re.search("0*([0-9]+)", message)):
        raise ValueError("no_number")
    if len(match[1]) > len(str(INT_MAX)) or int(match[1]) > INT_MAX:
        raise ValueError("overflow")
    return int(match[1])


class CategoryChangeTransformer(Transformer):
    """Emits a record, re-keyed by category, whenever a key's category changes."""

    inputs = ("record_key", "category", "headers")
    kept = POSITION
    state_schema = "category string"
    output_schema = (
        "new_key string, old_key string, previous_category string, origin string"
    )

    def initial_state(self) -> dict:
        return {"category": None}

    def summarize(self, record: Any, state: dict) -> None:
        state["category"] = record.category

    def process(self, record: Any, state: dict) -> tuple | None:
        previous_category = state["category"]
        self.summarize(record, state)
        if previous_category == record.category:
            return None
        origins = _decode_header_values(record, "origin")
        return (
            record.category,
            record.record_key,
            previous_category,
            origins[-1] if origins else None,
        )

    def merge(self, earlier: dict, later: dict) -> dict:
        return later


class ResettingCountTransformer(ValueTransformer):
    """Replaces each value with a running count per partition and category, which a timer resets every 5 s."""

    scope = ("partition_id", "category")
    inputs = ("category",)
    kept = (*POSITION, "record_key")
    in_arrival_order = True
    timer_ms = BATCH_MS
    state_schema = "count bigint, cleared boolean"
    output_schema = "new_value bigint"

    def initial_state(self) -> dict:
        return {"count": 0, "cleared": False}

    def summarize(self, record: Any, state: dict) -> None:
        state["count"] += 1

    def process(self, record: Any, state: dict) -> int | None:
        self.summarize(record, state)
        return None if record.category is None else state["count"]

    def on_timer(self, fired_ms: int, state: dict) -> bool:
        state.update(count=0, cleared=True)
        return True

    def merge(self, earlier: dict, later: dict) -> dict:
        return (
            later
            if later["cleared"]
            else {**earlier, "count": earlier["count"] + later["count"]}
        )


class DeadLetterCountProcessor(Processor):
    """Counts dead letters and cause headers per key, and tracks the latest cause."""

    inputs = ("headers",)
    state_schema = "letter_count bigint, cause_count bigint, last_cause string"

    def initial_state(self) -> dict:
        return {"letter_count": 0, "cause_count": 0, "last_cause": None}

    def process(self, record: Any, state: dict) -> None:
        state["letter_count"] += 1
        for cause in _decode_header_values(record, CAUSE_HEADER):
            state["cause_count"] += 1
            state["last_cause"] = cause or ""

    summarize = process

    def merge(self, earlier: dict, later: dict) -> dict:
        return {
            "letter_count": earlier["letter_count"] + later["letter_count"],
            "cause_count": earlier["cause_count"] + later["cause_count"],
            "last_cause": (later if later["cause_count"] else earlier)["last_cause"],
        }


class RecordLog:
    """A foreach action that writes each record's partition, offset and log line to Parquet.

    The output directory must be on shared storage accessible to PyArrow. Lines are flushed to the open file in
    small row groups, so a task's memory use is bounded regardless of its record count.
    """

    SCHEMA = "partition_id bigint, record_offset bigint, log_line string"
    ARROW_SCHEMA = pa.schema(
        {
            "partition_id": pa.int64(),
            "record_offset": pa.int64(),
            "log_line": pa.string(),
        }
    )

    def __init__(self, uri: str):
        self.uri = uri
        self.lines: list[tuple] = []
        self.characters = 0
        self.writer: pq.ParquetWriter | None = None
        self.name = ""
        self.groups = 0

    def __enter__(self) -> "RecordLog":
        return self

    def __call__(self, record: Any) -> None:
        fields = (
            "null" if field is None else field
            for field in (record.record_key, record.record_value)
        )
        line = RECORD_LOG_FORMAT.format(*fields)
        self.lines.append((record.partition_id, record.record_offset, line))
        self.characters += len(line)
        if self.characters >= LOG_GROUP_CHARACTERS:
            self._write()
            if self.groups >= LOG_FILE_GROUPS:
                self._finish_file()

    def __exit__(self, *exc_info: Any) -> None:
        if self.lines:
            self._write()
        if self.writer is not None:
            self._finish_file()

    def _write(self) -> None:
        if self.writer is None:
            fs, folder = FileSystem.from_uri(self.uri)
            self.name = f"{uuid.uuid4().hex}.parquet"
            self.writer = pq.ParquetWriter(
                f"{folder}/_{self.name}", self.ARROW_SCHEMA, fs, use_dictionary=False
            )
        self.writer.write_table(
            pa.table(list(zip(*self.lines)), schema=self.ARROW_SCHEMA)
        )
        self.lines, self.characters = [], 0
        self.groups += 1

    def _finish_file(self) -> None:
        """Close the file and remove the underscore prefix that hides partially written files from readers."""
        self.writer.close()
        fs, folder = FileSystem.from_uri(self.uri)
        fs.move(f"{folder}/_{self.name}", f"{folder}/{self.name}")
        self.writer, self.groups = None, 0


def cause_header(
    error_class: str | None, error_message: str | None
) -> list[tuple[str, bytes]]:
    """Return the cause header for a failed record, or an empty list if there was no error."""
    return (
        [] if error_class is None else [(CAUSE_HEADER, (error_message or "").encode())]
    )


def _update_checksum(total: int, member: Any) -> int:
    return (total * CHECKSUM_BASE + member.value_bytes) % CHECKSUM_MODULUS


def _merge_checksums(earlier: int, later: int, later_count: int) -> int:
    return (
        earlier * pow(CHECKSUM_BASE, later_count, CHECKSUM_MODULUS) + later
    ) % CHECKSUM_MODULUS


LENGTH_CHECKSUM = Fold(0, _update_checksum, "bigint", ["value_bytes"], _merge_checksums)


def try_map_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply a function that may raise to every record, returning each input with its result or error."""
    outcomes = try_map_records(
        read_records(spark, sf_dir, *KEY_AND_VALUE),
        first_number,
        "int",
        ["record_value"],
    )
    result_col = col("result").alias("result_number")
    error_col = col("error_message").alias("error_kind")
    return outcomes.select(*POSITION, *KEY_AND_VALUE, "ok", result_col, error_col)


def custom_call_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Call a Python function per record, routing results to the success topic and failures to the dead-letter topic."""
    call = make_python_call(
        lambda key, value: str(first_number(value)), recoverable=[ValueError]
    )
    job = RoutingJob(create_run_folder(spark, "custom-routing"), call)
    job.run(stream_table(spark, sf_dir, "input_records"))
    cause = when(col("outcome") != OK, last_cause("headers")).alias("cause")
    return job.results().select(*POSITION, "topic", *KEY_AND_VALUE, cause)


def custom_transformer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect category changes per key across a restart, using a transformer that re-keys and filters records."""
    job = UserCodeJob(
        create_run_folder(spark, "category-changes"), CategoryChangeTransformer()
    )
    columns = (*POSITION, *KEY_AND_VALUE, "headers")
    for stream in replay_table(
        spark, sf_dir, "input_records", columns, by_offset, restarts=1
    ):
        job.run(
            select_categorized(
                stream.dropna(subset="record_key"), *POSITION, "record_key", "headers"
            )
        )
    return job.results()


def custom_value_transformer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace values with a running count per category across a restart, using a transformer with a reset timer."""
    job = UserCodeJob(
        create_run_folder(spark, "resetting-counts"), ResettingCountTransformer()
    )
    for stream in replay_table(
        spark, sf_dir, "input_records", (*ARRIVAL_ORDER, *KEY_AND_VALUE), restarts=1
    ):
        job.run(with_category(stream).select(*ARRIVAL_ORDER, "record_key", "category"))
    return job.results()


def custom_processor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count dead letters per key with a processor that emits no records, and return its final state."""
    job = UserCodeJob(
        create_run_folder(spark, "letter-tally"), DeadLetterCountProcessor()
    )
    for stream in replay_table(
        spark, sf_dir, "dead_letters", (*POSITION, "record_key", "headers"), by_offset
    ):
        job.run(stream.dropna(subset="record_key"))
    return job.states()


def custom_header_transformer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the input to a topic, using a custom function to add a cause header where the first call failed."""
    failures = (
        read_table(spark, sf_dir, "call_failures")
        .drop("failed_at")
        .withColumn("outcome", lit(RECOVERABLE))
    )
    calls = StreamedCalls(CallLog(failures), create_run_folder(spark, "failures"))

    def add_cause_header(records: DataFrame) -> DataFrame:
        annotated = append_headers(
            calls.first_call(records), cause_header, ["error_class", "error_message"]
        )
        return annotated.select(records.columns)

    job = TransformJob(create_run_folder(spark, "marked-records"), add_cause_header)
    job.run_after_each(replay_table(spark, sf_dir, "input_records", cut=by_offset))
    created_ms = unix_millis("created_at").alias("created_ms")
    return job.results().select(
        *POSITION,
        *KEY_AND_VALUE,
        created_ms,
        header_list("headers").alias("header_list"),
    )


def custom_record_action(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log every record with a foreach sink across a restart, and return the deduplicated log lines."""
    run_folder = create_run_folder(spark, "record-log")
    log_folder = (run_folder / "lines").create()
    replay = replay_table(
        spark,
        sf_dir,
        "input_records",
        (*POSITION, *KEY_AND_VALUE),
        by_offset,
        restarts=1,
    )
    ForEachJob(run_folder, RecordLog(log_folder.full_uri())).run_after_each(replay)
    return (
        spark.read.schema(RecordLog.SCHEMA)
        .parquet(log_folder.uri)
        .dropDuplicates(list(POSITION_KEY))
    )


def custom_stage_chain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tags per window across all raw topics, using custom stages to decode, explode and re-key records.

    The stages and the aggregation run as a single job, which is restarted midway.
    """
    job = KeyCountJob(create_run_folder(spark, "tag-counts")).after(
        transforms.decode_records,
        lambda records: records.filter(
            col("value_valid") & col("created_at").isNotNull()
        ),
        lambda records: transforms.flat_map_values(records, tags),
        lambda records: transforms.select_key(records, lambda key, value: value),
    )
    columns = ("topic", *POSITION, "created_at", "key_bytes", "value_bytes")
    job.run_after_each(
        replay_table(spark, sf_dir, "wire_records", columns, by_offset, restarts=1)
    )
    return job.results().withColumnRenamed("record_key", "tag")


def custom_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an order-sensitive checksum of each cluster's value sizes, for comparing replays."""
    records = read_table(spark, sf_dir, "input_records").withColumn(
        "value_bytes", byte_length("record_value")
    )
    members = cut_lineage(
        select_categorized(records, *ARRIVAL_ORDER, "value_bytes").distinct()
    ).select("*", batch_start())
    return fold_groups(members, CLUSTER_KEY, LENGTH_CHECKSUM).withColumnRenamed(
        "total", "checksum"
    )


def _decode_header_values(record: Any, key: str) -> list[str | None]:
    values = (
        header["header_value"]
        for header in record.headers or ()
        if header and header["header_key"] == key
    )
    return [
        None if value is None else value.decode(errors="replace") for value in values
    ]
