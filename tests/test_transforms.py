"""Tests for stateless transforms, headers and byte conversions."""

import random

from pyspark.sql.functions import col, concat, lit, struct, udf, when

from tests.helpers import create_records_df, record, rows
from weirline.functions import headers
from weirline.operators import transforms
from weirline.records import KEY_AND_VALUE


def test_map_values_preserves_key_and_select_key_preserves_value(spark):
    records_df = create_records_df(spark, [record(0, "k", "v")])
    assert rows(transforms.map_values(records_df, concat), *KEY_AND_VALUE) == {
        ("k", "kv"): 1
    }
    assert rows(transforms.select_key(records_df, concat), *KEY_AND_VALUE) == {
        ("kv", "v"): 1
    }


def test_map_or_drop_drops_only_on_null_struct(spark):
    records_df = create_records_df(
        spark, [record(0, "a", "1"), record(1, "b", "2"), record(2, "a", None)]
    )
    swapped_df = transforms.map_or_drop(
        records_df, lambda key, value: when(key == "a", struct(value, key))
    )
    assert rows(swapped_df, "record_offset", *KEY_AND_VALUE) == {
        (0, "1", "a"): 1,
        (2, None, "a"): 1,
    }


def test_flat_map_values_accepts_python_udf(spark):
    split_chars_udf = udf(
        lambda key, value: None if value is None else list(value), "array<string>"
    )
    records_df = create_records_df(
        spark, [record(0, None, "aa"), record(1, "k", ""), record(2, "k", None)]
    )
    expanded_df = transforms.flat_map_values(records_df, split_chars_udf)
    assert rows(expanded_df, "element_no", *KEY_AND_VALUE) == {
        (1, None, "a"): 1,
        (2, None, "a"): 1,
    }


def test_branch_uses_first_match_and_drops_unmatched_records(spark):
    records_df = create_records_df(
        spark, [record(0, "ab"), record(1, "b"), record(2, "c"), record(3, None)]
    )
    conditions = [col("record_key").contains("a"), col("record_key").contains("b")]
    assert rows(
        transforms.branch(records_df, conditions), "record_offset", "branch_no"
    ) == {(0, 0): 1, (1, 1): 1}
    assert transforms.branch(records_df, []).isEmpty()


def test_headers_preserve_order_and_duplicate_keys(spark):
    original_headers = [
        ("exception cause", b"old"),
        (None, b"x"),
        ("exception cause", None),
    ]
    updated_headers = headers.append_header("headers", "exception cause", lit("né"))
    records_df = create_records_df(
        spark, [record(0, headers=original_headers), record(1, headers=None)]
    )
    result = records_df.select(
        headers.causes(updated_headers),
        headers.without_header(updated_headers, "exception cause"),
    ).collect()
    assert [tuple(row) for row in result] == [
        (["old", "", "né"], [(None, b"x")]),
        (["né"], []),
    ]


def test_decoding_replaces_each_maximal_malformed_sequence_and_round_trips_valid_utf8(
    spark,
):
    rng = random.Random(0)
    # Generate synthetic byte strings from the boundary values of the UTF-8 byte ranges.
    boundary_bytes = bytes.fromhex(
        "00417f808f909fa0bdbfc0c1c2dfe0e1ecedeeeff0f1f3f4f5ff"
    )
    samples = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(7))) for _ in range(5_000)
    ]
    schema = "sent binary, key_bytes binary, value_bytes binary"
    decoded_df = transforms.decode_records(
        spark.createDataFrame([(data, None, data) for data in samples], schema)
    )
    for row in transforms.encode_records(
        decoded_df.withColumn("text", col("record_value"))
    ).collect():
        assert row.text == bytes(row.sent).decode(errors="replace")
        assert row.value_valid == (row.value_bytes == row.sent)
        assert row.key_valid and row.key_bytes is None
