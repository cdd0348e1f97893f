"""Estimates from mergeable sketches, whose size does not grow with the number of keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    unix_millis,
    when,
    xxhash64,
)

from weirline.functions.times import window_start_ms

# 2^14 registers give a standard error of 0.8%, and near-exact counts at low cardinality.
KEY_SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000
COUNTERS_PER_HOT_KEY = 10
SKETCH_MERGE_GROUPS = 256


def key_sketch() -> Column:
    """Aggregate the non-null record keys into a HyperLogLog sketch."""
    # Hash the keys first, because the sketch ignores empty strings, which are valid keys.
    key = col("record_key")
    return hll_sketch_agg(when(key.isNotNull(), xxhash64(key)), KEY_SKETCH_BITS)


def estimate_key_growth(records: DataFrame, span_ms: int) -> DataFrame:
    """Estimate each partition's cumulative distinct key count at the end of each arrival-time span."""
    span_end = (window_start_ms("arrived_at", span_ms) + span_ms).alias("span_end_ms")
    span_sketches = records.groupBy("partition_id", span_end).agg(
        key_sketch().alias("keys")
    )
    cumulative_sketch = hll_union_agg("keys").over(
        Window.partitionBy("partition_id").orderBy("span_end_ms")
    )
    return span_sketches.select(
        "partition_id",
        "span_end_ms",
        hll_sketch_estimate(cumulative_sketch).alias("estimated_keys"),
    )


def estimate_delay_quantiles(records: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Estimate arrival delay quantiles for each category."""
    delay = unix_millis("arrived_at") - unix_millis("created_at")
    delays = percentile_approx(
        delay, [permille / 1000 for permille in permilles], QUANTILE_ACCURACY
    )
    per_category = records.groupBy("category").agg(
        count("*").alias("record_count"), delays.alias("delays")
    )
    quantiles = explode(map_from_arrays(lit(list(permilles)), "delays")).alias(
        "permille", "delay_ms"
    )
    return per_category.select("*", quantiles).select(
        "category", "permille", "record_count", "delay_ms"
    )


def find_hot_keys(records: DataFrame, inverse_support: int) -> DataFrame:
    """Find keys with at least ``1 / inverse_support`` of the keyed rows, in one pass and without shuffling keys.

    A frequent-items sketch never underestimates, so no hot key is missed, and it is sized to
    overestimate by less than half the threshold. Sketches are merged in two stages, so that no
    single task has to merge all of them.
    """
    num_counters = lit(inverse_support * COUNTERS_PER_HOT_KEY)
    partial_sketches = (
        records.filter(col("record_key").isNotNull())
        .withColumn("merger", pmod(spark_partition_id(), lit(SKETCH_MERGE_GROUPS)))
        .groupBy("merger")
        .agg(
            count("*").alias("rows"),
            call_function(
                "approx_top_k_accumulate", col("record_key"), num_counters
            ).alias("sketch"),
        )
    )
    # Group by a constant so that empty input returns no rows; a global aggregate would fail on an empty sketch.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("keyed_rows"),
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
    )
    candidates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * inverse_support)
    )
    estimates = merged_sketch.select(
        "keyed_rows", inline(candidates).alias("record_key", "estimated_count")
    )
    hot_keys = estimates.filter(
        col("estimated_count") * inverse_support >= col("keyed_rows")
    )
    return hot_keys.select("record_key", "keyed_rows", "estimated_count")
