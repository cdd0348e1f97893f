"""Tests for strict JSON parsing, lossless field updates and the jobs that use them."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit, struct, transform

from tests.helpers import FileBackedTopic, create_records_df, record, make_payload, rows
from tests.models import (
    Fractional,
    expected_cluster_members,
    parse_json_object,
    load_records,
)
from tests.odd_tables import EDGE_CASE_PAYLOADS
from weirline.functions import payload
from weirline.jobs.payloads import payload_validation, rekey_by_category
from weirline.operators.payloads import validate, with_message
from weirline.sources.tables import write_table
from weirline.stops import StoppedAtRecord
from weirline.streaming.topics import RekeyJob

VALUE = "value"
TYPE_NAMES = {
    str: "string",
    int: "number",
    Fractional: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def mutated_payloads(count: int) -> list[str | None]:
    """Return the edge-case payloads plus fuzzed variants with characters randomly inserted, deleted or replaced."""
    rng = random.Random(1)
    seeds = [text for text in EDGE_CASE_PAYLOADS if text and "ud83d" not in text] + [
        make_payload("a", "plain message")
    ] * 8
    payloads = list(EDGE_CASE_PAYLOADS)
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.choice([1, 1, 2])):
            i = rng.randrange(len(text) + 1)
            text = (
                text[:i]
                + rng.choice(["", "", *'""\\{}[],: \n\t\x0c\x00\'/0-.e '])
                + text[i + rng.randrange(2) :]
            )
        payloads.append(text)
    return payloads


def is_strict_json(text: str | None) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return False
    return True


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(
        [(text,) for text in mutated_payloads(6_000)], "value string"
    )


def test_parsing_matches_strict_json_parser(texts):
    value = col(VALUE)
    fields = payload.read_fields(value, "category")
    types_col = transform(
        payload.all_fields(value),
        lambda x: struct(x["name"], payload.json_type(x["field"])),
    )
    parsed_df = texts.select(
        value,
        payload.is_json(value),
        fields.isNotNull(),
        payload.as_string(fields["category"]),
        types_col,
    )
    for text, is_valid, is_object, category, types in parsed_df.collect():
        document = parse_json_object(text)
        assert (is_valid, is_object, types is not None) == (
            is_strict_json(text),
            *[document is not None] * 2,
        ), text
        if document is not None:
            assert category == (
                document["category"]
                if isinstance(document.get("category"), str)
                else None
            ), text
            assert sorted(types) == sorted(
                (name, TYPE_NAMES.get(type(v), "null")) for name, v in document.items()
            )


@pytest.mark.parametrize("key", [None, 'a "quoted" \\ $1 key\n'])
def test_put_field_preserves_other_fields(texts, key):
    objects_df = texts.filter(payload.read_fields(col(VALUE), "category").isNotNull())
    updated_df = objects_df.select(
        VALUE, payload.put_field(col(VALUE), "origKey", lit(key).cast("string"))
    )
    for before, after in updated_df.collect():
        assert parse_json_object(after) == {
            **parse_json_object(before),
            "origKey": key,
        }, before
        assert [name for name, _ in json.loads(after, object_pairs_hook=list)].count(
            "origKey"
        ) == 1, before


def test_put_field_minifies_json_and_preserves_numeric_literals(spark):
    before = ' {\n "n" : 1.50e+400, "counter": [1, {"counter": 2}], "s": "a , b" }'
    after = (
        spark.range(1)
        .select(payload.put_field(lit(before), "counter", lit("4")))
        .first()[0]
    )
    assert after == '{"n":1.50e+400,"s":"a , b","counter":"4"}'


def test_large_payloads_are_parsed_and_updated_without_truncation(spark):
    message = 'line "quoted" \\ \n' * 20_000 + "end"
    text = json.dumps(
        {
            "origKey": "old",
            "value": message,
            "list": list(range(2_000)),
            "category": "last",
        }
    )
    value = col(VALUE)
    fields = payload.read_fields(value, "category", "value")
    payloads_df = spark.createDataFrame([(text,), (text[:200_000],)], "value string")
    string_cols = [payload.as_string(fields[name]) for name in ("category", "value")]
    valid_df = payloads_df.filter(fields.isNotNull())
    [(category, parsed_message, updated)] = valid_df.select(
        *string_cols, payload.put_field(value, "origKey", lit("k"))
    ).collect()
    assert (category, parsed_message, json.loads(updated)) == (
        "last",
        message,
        {**json.loads(text), "origKey": "k"},
    )


def test_nesting_depth_and_token_length_do_not_affect_validity(spark):
    def nest(inner: str) -> str:
        return '[{"]":' * 1_001 + inner + "}]" * 1_001

    valid = [
        f'"value":{nest("1")}',
        f'"x":{nest("[]")}',
        f'"value":{"7" * 1_001}',
        f'"{"n" * 50_001}":1',
    ]
    invalid = [
        f'"value":{nest("1,")}',
        f'"x":{nest("1")[:-1]}',
        f'"value":0{"7" * 1_001}',
        f'"{"n" * 50_001}\\x":1',
    ]
    payloads = [f'{{{member},"category":"last"}}' for member in valid + invalid] + [
        nest("1"),
        f"{nest('1')},1",
    ]
    records_df = create_records_df(
        spark, [record(offset, value=text) for offset, text in enumerate(payloads)]
    )
    verdicts = [
        row.verdict for row in validate(records_df).orderBy("record_offset").collect()
    ]
    assert verdicts == ["ok"] * 4 + ["not_json"] * 4 + ["not_object", "not_json"]
    assert rows(with_message(records_df), "category") == {("last",): 4, (None,): 6}


def test_rekey_preserves_all_valid_records(spark, data_dir):
    expected = {
        position: (category, key, len(document), document)
        for position, (_, category, _, _, key, document) in expected_cluster_members(
            load_records(data_dir)
        ).items()
    }
    result = rekey_by_category(spark, data_dir).collect()
    assert len(result) == len(expected)
    assert {
        row[:2]: (*row[2:5], parse_json_object(row.payload)) for row in result
    } == expected


def test_rekey_preserves_timestamps_and_headers_and_quarantines_malformed_records(
    spark, folder
):
    valid = record(0, "k", make_payload("one"), at=5, headers=[("trace", b"\xff")])
    malformed = record(1, "k", "[1]")
    job = FileBackedTopic(folder).run(RekeyJob(folder), [valid, malformed])
    preserved_cols = ["created_at", "headers"]
    assert (
        job.results().select(preserved_cols).collect()
        == create_records_df(spark, [valid]).select(preserved_cols).collect()
    )
    assert job.quarantine().collect() == create_records_df(spark, [malformed]).collect()


def test_strict_job_does_not_commit_batch_with_malformed_record(folder):
    topic = FileBackedTopic(folder)
    job = topic.run(
        RekeyJob(folder, strict=True), [record(0, value=make_payload("one"))]
    )
    with pytest.raises(StoppedAtRecord) as exc_info:
        topic.run(job, [record(1, value=make_payload("one")), record(2, value="bad")])
    assert exc_info.value.record_offset == 2
    assert rows(job.results(), "record_offset") == {(0,): 1}


def test_strict_validation_raises_and_writes_no_rows(spark, folder, odd_dir):
    records_df = create_records_df(
        spark, [record(0, value=make_payload("one")), record(1, value='{"category":7}')]
    )
    with pytest.raises(StoppedAtRecord, match="offset 1: <bad_category>"):
        write_table(validate(records_df, strict=True), folder / "checked")
    assert not folder.glob("checked/*.parquet")
    with pytest.raises(StoppedAtRecord):
        payload_validation(spark, odd_dir, strict=True)
