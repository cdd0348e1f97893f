"""Tests that block-based scans match plain window functions and keep blocks small under timestamp skew."""

import random
from bisect import bisect_right

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    length,
    lit,
    timestamp_millis,
    when,
)
from pyspark.sql.types import StructType

from tests.helpers import to_arrow_table, create_records_df, rows
from tests.odd_tables import generate_edge_case_records
from weirline.plans.groups import map_sorted_groups, to_list
from weirline.plans.joins import broadcast_if_small, join_summaries
from weirline.plans.ordering import (
    BLOCK_BITS,
    TIME_BLOCKS_PER_TASK,
    offset_order,
    time_order,
    with_bucket,
)
from weirline.plans.scans import (
    with_row_numbers,
    with_running_aggregates,
    with_aggregates_as_of,
)
from weirline.plans.shapes import RANGE_CHUNK, explode_range
from weirline.session import get_shuffle_partitions


@pytest.mark.parametrize("exclusive", [False, True])
@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("scope", [[], ["record_key"], ["partition_id"]])
def test_running_aggregates_match_plain_window(spark, scope, descending, exclusive):
    records_df = create_records_df(
        spark, generate_edge_case_records(random.Random(2), 500)
    ).drop("headers")
    order = offset_order() if scope == ["partition_id"] else time_order(records_df)
    order = order.reversed() if descending else order
    value_length = length("record_value")
    aggregates = {
        "total": (F.sum, value_length),
        "least": (F.min, value_length),
        "newest": (F.max, col("created_at")),
    }

    window = Window.partitionBy(*scope).orderBy(*order.directed(*order.keys))
    window = window.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    expected_df = records_df.withColumns(
        {
            name: agg_func(expr).over(window)
            for name, (agg_func, expr) in aggregates.items()
        }
    )
    assert rows(
        with_running_aggregates(
            records_df, scope, order, aggregates, exclusive=exclusive
        )
    ) == rows(expected_df)


def test_row_numbers_continue_from_start_values(spark):
    records_df = spark.createDataFrame(
        [("a", 5), ("a", 900_000), (None, 1), ("b", 1)],
        "name string, record_offset long",
    )
    start_df = spark.createDataFrame(
        [("a", 10), (None, 20), ("unused", 30)], "name string, place long"
    )
    result_df = with_row_numbers(
        records_df, ["name"], offset_order(), "place", start_df
    )
    assert set(rows(result_df)) == {
        ("a", 5, 11),
        ("a", 900_000, 12),
        (None, 1, 21),
        ("b", 1, 1),
    }


def test_skewed_timestamp_in_single_partition_is_split_into_blocks(spark):
    offset = col("record_offset")
    skewed_timestamp = timestamp_millis(
        when(offset < 400_000, 450_000).otherwise(offset)
    )
    records_df = (
        spark.range(500_000)
        .toDF("record_offset")
        .withColumns({"partition_id": lit(0), "arrived_at": skewed_timestamp})
    )
    blocked_df = time_order(records_df).with_block(records_df)
    block_stats_df = blocked_df.groupBy("block").agg(
        count("*").alias("size"), bool_or(offset < 400_000).alias("flood")
    )
    target_block_size = 500_000 / (TIME_BLOCKS_PER_TASK * get_shuffle_partitions(spark))
    assert all(
        block.size <= (2**BLOCK_BITS if block.flood else 1.5 * target_block_size)
        for block in block_stats_df.collect()
    )


@pytest.mark.parametrize("edges", [[], [3], [1, 1, 2, 5], list(range(0, 33, 2))])
def test_bucket_assignment_matches_binary_search(spark, edges):
    bucketed_rows = with_bucket(
        spark.range(-2, 36), "bucket", col("id"), edges
    ).collect()
    assert all(
        bucket == bisect_right(edges, number) for number, bucket in bucketed_rows
    )


def test_explode_range_emits_all_values_across_chunks(spark):
    last = 2 * RANGE_CHUNK + 7
    ranges_df = spark.createDataFrame(
        [("long", -3, last), ("single", 4, 4)], "name string, first long, last long"
    )
    summary_df = (
        explode_range(ranges_df, "first", "last", "n")
        .groupBy("name")
        .agg(count("n"), F.sum("n"))
    )
    assert set(rows(summary_df)) == {
        ("long", last + 4, sum(range(-3, last + 1))),
        ("single", 1, 4),
    }


def test_broadcast_hint_is_applied_only_within_row_limit(spark, capsys):
    for limit, expect_hint in [(5, True), (4, False)]:
        broadcast_if_small(spark.range(5), limit).explain(extended=True)
        assert ("broadcast" in capsys.readouterr().out) == expect_hint


def test_group_spanning_arrow_batches_is_complete_and_sorted(spark):
    def count_increases(key, group_rows):
        ids = [row.id for row in group_rows]
        yield *key, sum(previous < current for previous, current in zip(ids, ids[1:]))

    input_df = (
        spark.range(30_000)
        .withColumn("name", when(col("id") < 5, "few"))
        .orderBy(F.hash("id"))
    )
    schema = StructType.fromDDL("name string, rises long")
    assert set(
        rows(
            map_sorted_groups(
                input_df, ["name"], ["id"], ["id"], count_increases, schema
            )
        )
    ) == {
        ("few", 4),
        (None, 29_994),
    }


def test_to_list_matches_arrow_to_pylist_including_slices():
    table = to_arrow_table(generate_edge_case_records(random.Random(6), 200))
    for column in [*table.columns, table.to_struct_array()]:
        for array in (column.chunk(0), column.chunk(0)[7:90], column.chunk(0)[:0]):
            assert to_list(array) == array.to_pylist()


@pytest.mark.parametrize("heaviest", [0, 2, 100])
def test_join_summaries_matches_each_row_once_for_any_broadcast_group_count(
    spark, heaviest
):
    keys_df = create_records_df(
        spark, generate_edge_case_records(random.Random(8), 300)
    ).select("record_key", "record_offset")
    joined_df = join_summaries(
        keys_df,
        keys_df.groupBy("record_key").count(),
        ["record_key"],
        "count",
        heaviest,
    )
    assert rows(joined_df) == rows(
        keys_df.withColumn("count", count("*").over(Window.partitionBy("record_key")))
    )


@pytest.mark.parametrize("descending", [False, True])
def test_as_of_aggregates_include_rows_up_to_probe_offset(spark, descending):
    offsets = [1, 2, 70_000, 140_000, 140_001, 900_000]
    probe_offsets = [0, 2, 2, 140_000, 500_000, 2**40]
    records_df, probes_df = (
        spark.createDataFrame([(n,) for n in values], "record_offset long")
        for values in (offsets, probe_offsets)
    )
    order = offset_order().reversed() if descending else offset_order()
    result_df = with_aggregates_as_of(
        probes_df, records_df, [], order, {"seen": (F.sum, lit(1))}
    )
    expected = [
        (probe, sum(n >= probe if descending else n <= probe for n in offsets) or None)
        for probe in probe_offsets
    ]
    assert sorted(map(tuple, result_df.collect())) == expected
