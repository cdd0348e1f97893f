"""Small edge-case tables. All data is synthetic, and much of it is deliberately malformed.

Only the invariants that the jobs may rely on are preserved. Offsets skip across blocks and
do not follow arrival order, timestamps tie and fall on window boundaries, the error class
hierarchy has cycles, and the data is skewed towards one key and one category.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 14, 23, 59, tzinfo=timezone.utc)

EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "17",
    '"text"',
    "plain text",
    "{}",
    " { } ",
    '[{"category":"a"}]',
    "{'category':'a'}",
    '{"category":"a"',
    '{"category":"a",}',
    '{"category":"a"} trailing',
    '{"category":"a"}{"category":"b"}',
    '{"category":"a"},{"seal":1}]}',
    '{"category":"a"}],"items":[{"category":"b"}',
    '{"category":"a","load":NaN}',
    '{"category":"a","value":"raw\ttab"}',
    '{"category":"a","value":"bad \\x escape"}',
    '{"category":"a","severity":01}',
    '\ufeff{"category":"a"}',
    '{"category":7}',
    '{"category":"7","value":7}',
    '{"category":{"x":1,"x":2}}',
    '{"category":null,"value":"none 00042"}',
    '{"Category":"a","value":"2147483648"}',
    '{"category":"a","category":"b","value":"-2147483647"}',
    '{"category":"a","category":null}',
    '{"category":[],"category":"a"}',
    '{"c\\u0061tegory":"caf\\u00e9","value":"\\"quoted\\" \\ud83d\\ude00 \u0663"}',
    '{"category":"a","origKey":"old","counter":3,"origKey":{"origKey":[1,{"a":","}]}}',
    '{"orig\\u004Bey":1,"ctx":{"zone":"z","counter":"1","origKey":"inner"},"category":"b"}',
    '\n{\t"category" : "a ",\r\n "tags" : [ "x", 1, null, "", "x", ["y"], {"z":"1"} ] }\n',
    '{"category":"a","severity":2.0,"serial":9223372036854775807,"ctx":{"zone":"p","zone":"q"}}',
    '{"category":"a","severity":"3","serial":9223372036854775808,"ctx":{"zone":5},"tags":"x"}',
    '{"category":"a","severity":-3,"serial":1e2,"ctx":"{\\"zone\\":\\"z\\"}","tags":[],"ok":true}',
    '{"category":"b","huge":123456789012345678901234567890123456789012345,"fine":0.12345678901234567890123}',
]

INVALID_UTF8 = [b"caf\xe9", b"\xe2\x82", b"\xed\xa0\x80"]
EDGE_CASE_BYTES = [
    None,
    b"",
    b"ok 12",
    b" two\t\r\n 34  words ",
    b"\xef\xbb\xbf\x00x",
    *INVALID_UTF8,
]
HEADER_NAMES = [
    "exception cause",
    "exception cause",
    "Exception Cause",
    "exception cause ",
    "origin",
    "",
    None,
]
KEYS = [
    None,
    "",
    "null",
    "hot",
    "hot",
    "hot",
    "hot",
    "Hot",
    "unit-1",
    "\uff5e",
    "\U0001f600",
    *"abcdefghijkl",
]
CATEGORIES = ["a", "a", "a", "a", "b", "A", "", "café", "cafe\u0301"]

ERROR_CLASS_PARENTS = {
    "Busy": "IllegalStateException",
    "VeryBusy": "Busy",
    "IllegalStateException": "Runtime",
    "Runtime": None,
    "Orphan": "Unlisted",
    "Hen": "Egg",
    "Egg": "Hen",
    "Chick": "Hen",
    "Self": "Self",
}
RECOVERABLE_CLASSES = ["IllegalStateException", "Busy", "VeryBusy"]
FATAL_CLASSES = [
    "Runtime",
    "Orphan",
    "Chick",
    "Egg",
    "Self",
    "Unknown",
    "illegalstateexception",
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_HEADERS_TYPE = pa.list_(
    pa.struct({"header_key": pa.string(), "header_value": pa.binary()})
)
_POSITION_FIELDS = {"partition_id": pa.int64(), "record_offset": pa.int64()}
_KEY_VALUE_FIELDS = {"record_key": pa.string(), "record_value": pa.string()}
_RECORD_FIELDS = {
    **_POSITION_FIELDS,
    "created_at": _TIMESTAMP_TYPE,
    "arrived_at": _TIMESTAMP_TYPE,
    **_KEY_VALUE_FIELDS,
    "headers": _HEADERS_TYPE,
}

TABLE_SCHEMAS = {
    "input_records": _RECORD_FIELDS,
    "dead_letters": {**_RECORD_FIELDS, "prior_offset": pa.int64()},
    "wire_records": {
        "topic": pa.string(),
        **_POSITION_FIELDS,
        "created_at": _TIMESTAMP_TYPE,
        "key_bytes": pa.binary(),
        "value_bytes": pa.binary(),
        "headers": _HEADERS_TYPE,
    },
    "call_failures": {
        **_POSITION_FIELDS,
        "attempt": pa.int32(),
        "failed_at": _TIMESTAMP_TYPE,
        "error_class": pa.string(),
        "error_message": pa.string(),
    },
    "error_classes": {"class_name": pa.string(), "parent_name": pa.string()},
    "outbox_messages": {
        "message_id": pa.int64(),
        "queued_at": _TIMESTAMP_TYPE,
        "message_key": pa.string(),
        "category": pa.string(),
        "message_text": pa.string(),
    },
    "send_receipts": {
        "receipt_id": pa.int64(),
        "message_id": pa.int64(),
        "acked_at": _TIMESTAMP_TYPE,
        **_POSITION_FIELDS,
        "error_message": pa.string(),
    },
    "poll_batches": {
        "batch_id": pa.int64(),
        "consumer_name": pa.string(),
        "polled_at": _TIMESTAMP_TYPE,
        "polled_records": pa.list_(
            pa.struct({**_POSITION_FIELDS, **_KEY_VALUE_FIELDS})
        ),
    },
    "stored_entries": {
        "store_name": pa.string(),
        "partition_id": pa.int64(),
        "store_key": pa.string(),
        "store_value": pa.string(),
    },
    "offset_commits": {
        "commit_id": pa.int64(),
        "group_name": pa.string(),
        "topic": pa.string(),
        "partition_id": pa.int64(),
        "next_offset": pa.int64(),
        "committed_at": _TIMESTAMP_TYPE,
    },
    "consumer_groups": {
        "group_name": pa.string(),
        "reset_policy": pa.string(),
        "started_at": _TIMESTAMP_TYPE,
    },
    "events": {
        "event_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "event_type": pa.string(),
    },
}


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the given tables as Parquet, and an empty table for each one omitted."""
    for name, fields in TABLE_SCHEMAS.items():
        rows = [dict(zip(fields, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def split_tables(source_dir: str, output_dir: Path, num_files: int) -> str:
    """Copy each table to a directory of part files, so that duplicate rows are spread across files."""
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        (output_dir / f"{name}.parquet").mkdir()
        for file_index in range(num_files):
            part = table.take(list(range(file_index, len(table), num_files)))
            pq.write_table(
                part, output_dir / f"{name}.parquet" / f"part-{file_index}.parquet"
            )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    records = generate_edge_case_records(rng, 900)
    dead_letters = _generate_dead_letters(rng)
    messages = _generate_messages(rng)
    groups = [
        ("g", "latest"),
        ("G", "earliest"),
        ("none", None),
        ("odd", "Earliest"),
        ("new", "earliest"),
    ]
    return write_tables(
        output_dir,
        input_records=_with_duplicates(rng, records),
        dead_letters=_with_duplicates(rng, dead_letters),
        wire_records=_with_duplicates(rng, _generate_wire_records(rng)),
        call_failures=_with_duplicates(rng, _generate_failures(rng, records)),
        error_classes=list(ERROR_CLASS_PARENTS.items()),
        outbox_messages=messages,
        send_receipts=_with_duplicates(rng, _generate_receipts(rng)),
        poll_batches=_generate_polls(rng, records),
        stored_entries=[
            (store, partition, prefix + key, "old")
            for store, prefix in (("latest", ""), ("errors", "n"))
            for partition in (0, 1, 2, 3, 50)
            for key in ("hot", "", "null", "gone")
        ],
        offset_commits=_generate_commits(rng, records),
        consumer_groups=[(*group, rng.choice(records)[3]) for group in groups]
        + [
            ("early", "latest", START - timedelta(days=1)),
            ("late", "latest", START + timedelta(days=1)),
        ],
        events=[
            (
                rng.randrange(50),
                rng.choice([None, datetime(2024, 1, 1) + timedelta(hours=n)]),
                rng.choice(KEYS),
            )
            for n in [*range(49), *range(49)]
        ],
    )


def generate_edge_case_records(rng: random.Random, count: int) -> list[tuple]:
    """Generate records that arrive in bursts over about 35 minutes."""
    next_offsets = {0: 0, 1: 65_530, 2: 2**40, 3: 0}
    records = []
    for _ in range(count):
        partition = rng.choice([0, 0, 0, 1, 2, 3])
        next_offsets[partition] += rng.choices([1, 2, 70_000], [20, 4, 1])[0]
        burst_ms = rng.choice([0, 0, 0, 0, 0, 72_000, 200_000, 2_100_000, 2_100_000])
        arrived_at = START + timedelta(milliseconds=burst_ms + 250 * rng.randrange(49))
        arrived_at += timedelta(microseconds=rng.choice([0, 0, 999]))
        delay_ms = rng.choice(
            [0, 0, 1, 250, 250, 750, 1_000, 1_500, -250, 4_000, 90_000_000]
        )
        created_at = arrived_at - timedelta(milliseconds=delay_ms)
        key = rng.choice(KEYS)
        value = _random_payload(rng)
        if records and rng.random() < 0.05:
            _, _, created_at, _, key, value, _ = rng.choice(
                [record for record in records if record[2] <= arrived_at] or records
            )
        records.append(
            (
                partition,
                next_offsets[partition],
                created_at,
                arrived_at,
                key,
                value,
                _random_headers(rng),
            )
        )
    return records


def _random_payload(rng: random.Random) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(EDGE_CASE_PAYLOADS)
    payload = {
        "category": rng.choice(CATEGORIES),
        "value": rng.choice(["pump stuck", "valve 7 leaks", 'say "hi"']),
    }
    return json.dumps(payload, separators=(",", ":"), ensure_ascii=rng.random() < 0.2)


def _random_headers(rng: random.Random) -> list | None:
    headers = [
        (rng.choice(HEADER_NAMES), rng.choice(EDGE_CASE_BYTES))
        for _ in range(rng.randrange(4))
    ]
    return rng.choices([None, headers, [None, *headers]], [3, 6, 1])[0]


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[len(rows) // 2]] * 20
    return rng.sample(rows, len(rows))


def _generate_failures(rng: random.Random, records: list[tuple]) -> list[tuple]:
    """Generate call failures.

    First attempts fail fatally on the first record of partition 3, late in partitions 0 and 1,
    and never in partition 2.
    """
    partition_3_start = next(record[:2] for record in records if record[0] == 3)
    failures = {
        (*partition_3_start, 1): "Runtime",
        (9, 9, 1): "Runtime",
        (0, -5, 1): "Runtime",
    }
    for index, (partition, offset, *_) in enumerate(records):
        for attempt in rng.choice(
            [[], [], [1], [1], [2], [1, 2], [1, 2, 3, 4], [1, 3], [0, 1]]
        ):
            may_be_fatal = attempt != 1 or (
                partition != 2 and index > len(records) // 2
            )
            error_classes = (
                FATAL_CLASSES
                if may_be_fatal and rng.random() < 0.3
                else RECOVERABLE_CLASSES
            )
            failures.setdefault((partition, offset, attempt), rng.choice(error_classes))
    return [
        (*call, START, error_class, rng.choice([None, "", "busy 5", "Zähler"]))
        for call, error_class in failures.items()
    ]


def _generate_dead_letters(rng: random.Random) -> list[tuple]:
    dead_letters = []
    for record in generate_edge_case_records(rng, 400):
        partition, offset = record[:2]
        earlier_offsets = [
            dead_letter[1]
            for dead_letter in dead_letters
            if dead_letter[0] == partition
        ] or [None]
        prior_offsets = [
            earlier_offsets[-1],
            rng.choice(earlier_offsets),
            None,
            offset,
            offset + 1,
            offset - 1,
            offset - 69_000,
        ]
        dead_letters.append(
            (*record, rng.choices(prior_offsets, [30, 4, 1, 1, 1, 1, 1])[0])
        )
    return dead_letters


def _generate_wire_records(rng: random.Random) -> list[tuple]:
    topics = ("audit", "Audit", "007", "a/b=c %", "")
    tags_payload = b'{"tags":["a","a","",7,null,["b"],"\\u00e9"]}'
    tagged_values = [
        tags_payload,
        b"\xef\xbb\xbf" + tags_payload,
        b'{"tags":["caf\xe9"]}',
        b'{"tags":"a"}',
    ]
    return [
        (
            topic,
            n % 2,
            n,
            None if topic == "007" else START,
            *rng.choices(EDGE_CASE_BYTES, k=2),
            _random_headers(rng),
        )
        for topic in topics
        for n in range(12)
    ] + [
        (topic, 0, n, None if topic == "007" else START, b"\xff", value, None)
        for topic in topics
        for n, value in enumerate(tagged_values, 12)
    ]


def _generate_messages(rng: random.Random) -> list[tuple]:
    texts = [
        None,
        "",
        " padded ",
        'q"uote\\',
        "\b\t\n\f\r\x00\x1f\x7f",
        "/\u2028\U0001f600",
    ]
    return [
        (
            n * 70_001,
            START + timedelta(seconds=rng.randrange(4)),
            rng.choice(KEYS),
            *rng.choices(texts, k=2),
        )
        for n in range(-3, 120)
    ]


def _generate_receipts(rng: random.Random) -> list[tuple]:
    return [
        (
            receipt_id,
            rng.randrange(130) * 70_001,
            START,
            rng.choice([None, 0, 0, 1]),
            rng.choices([None, rng.randrange(60)], [1, 5])[0],
            rng.choice([None, "", "timeout"]),
        )
        for receipt_id in range(180)
    ]


def _generate_polls(rng: random.Random, records: list[tuple]) -> list[tuple]:
    record_pool = [None] * 20 + [
        (*record[:2], *record[4:6]) for record in records[:300]
    ]
    return [
        (
            batch_id,
            "poller",
            START,
            rng.choices(record_pool, k=rng.choice([0, 1, 12, 40])),
        )
        for batch_id in range(30)
    ]


def _generate_commits(rng: random.Random, records: list[tuple]) -> list[tuple]:
    return [
        (
            commit_id,
            rng.choice(["g", "G", "stranger", "late"]),
            rng.choice(["input_records", "input_records", "dead_letters", "other"]),
            rng.choice([partition, partition, 50]),
            offset + rng.choice([0, 0, 1, -1, 2**41]),
            arrived_at,
        )
        for commit_id, (partition, offset, _, arrived_at, *_) in enumerate(
            rng.choices(records, k=120)
        )
    ]
