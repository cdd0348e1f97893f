"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, timestamp_millis

from tests.helpers import rows
from tests.models import category_of, in_arrival_order, load_records, to_epoch_ms
from weirline.jobs import estimates
from weirline.operators.sketches import find_hot_keys, estimate_key_growth


@pytest.fixture(params=["larger_sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close(result_df, exact: dict) -> None:
    estimated = {row[:2]: row[2] for row in result_df.collect()}
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[group] - count) <= max(2, 0.05 * count)
        for group, count in exact.items()
    )


def test_store_size(spark, data_dir):
    keys_by_partition, exact = defaultdict(set), {}
    for record in in_arrival_order(load_records(data_dir)):
        seen = keys_by_partition[record.partition_id]
        seen.update({record.record_key} - {None})
        exact[
            record.partition_id,
            (to_epoch_ms(record.arrived_at) // 600_000 + 1) * 600_000,
        ] = len(seen)
    assert_close(estimates.approx_store_size(spark, data_dir), exact)


def test_key_growth_counts_empty_string_and_ignores_null(spark):
    keys_df = spark.createDataFrame(
        [(0, ""), (1, None)], "partition_id long, record_key string"
    )
    growth_df = estimate_key_growth(
        keys_df.withColumn("arrived_at", timestamp_millis(lit(0))), 10
    )
    assert rows(growth_df) == Counter([(0, 10, 1), (1, 10, 0)])


def test_affected_keys(spark, data_dir):
    keys_by_window = defaultdict(set)
    for record in load_records(data_dir):
        if (category := category_of(record)) is not None:
            keys_by_window[
                category, to_epoch_ms(record.created_at) // 60_000 * 60_000
            ].add(record.record_key)
    exact = {window: len(keys - {None}) for window, keys in keys_by_window.items()}
    assert_close(estimates.approx_affected_keys(spark, data_dir), exact)


def test_delay_quantiles(spark, data_dir):
    delays = defaultdict(list)
    for record in in_arrival_order(load_records(data_dir)):
        if (category := category_of(record)) is not None:
            delays[category].append(
                to_epoch_ms(record.arrived_at) - to_epoch_ms(record.created_at)
            )
    result = sorted(estimates.approx_delay_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in result] == [
        (name, p) for name in sorted(delays) for p in (500, 900, 990, 999)
    ]
    assert result == sorted(result, key=lambda row: (row.category, row.delay_ms))
    for category, permille, count, delay in result:
        sorted_delays = sorted(delays[category])
        ranks = range(
            bisect_left(sorted_delays, delay) + 1,
            bisect_right(sorted_delays, delay) + 1,
        )
        assert count == len(sorted_delays)
        assert any(
            abs(rank - count * permille / 1000) <= count / 1000 + 1 for rank in ranks
        )


def assert_hot_keys(result_df, counts: Counter) -> None:
    total = counts.total()
    hot_keys = {row.record_key: row for row in result_df.collect()}
    assert {
        key for key, count in counts.items() if count >= total / 1000
    } <= hot_keys.keys()
    for key, row in hot_keys.items():
        assert row.keyed_rows == total and counts[key] >= total / 2000
        assert abs(row.estimated_count - counts[key]) <= total / 2000


def test_hot_keys(spark, data_dir):
    counts = Counter(
        record.record_key
        for record in load_records(data_dir)
        if record.record_key is not None
    )
    assert_hot_keys(estimates.approx_hot_keys(spark, data_dir), counts)


def test_finds_hot_keys_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 1000 < 300 THEN id % 1000 WHEN id % 3000 = 999 THEN -1 ELSE 1000 + id END"
    keys_df = spark.range(0, 900_000, numPartitions=9).selectExpr(
        f"string({key_expr}) AS record_key"
    )
    assert_hot_keys(
        find_hot_keys(keys_df, 1_000),
        Counter(keys_df.toArrow()["record_key"].to_pylist()),
    )
