"""Per-category inactivity and volume spike alerts, based on arrival time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, sqrt, unix_millis

from weirline.functions.times import MINUTE_MS, floor_to, window_start_ms
from weirline.plans.shapes import union_optional


def find_arrivals_before_gaps(
    records: DataFrame, silence_ms: int, pending_arrivals: DataFrame | None = None
) -> DataFrame:
    """Return each arrival (``last_seen_ms``) not followed by a record of the same category within ``silence_ms``.

    Arrivals are bucketed by ``silence_ms``. A longer gap cannot fit inside one bucket, so only each bucket's
    first and last arrivals are compared. ``pending_arrivals`` holds earlier arrivals that are still being tracked.
    """
    last_seen = col("last_seen_ms")
    arrivals = union_optional(
        records.select("category", unix_millis("arrived_at").alias("last_seen_ms")),
        pending_arrivals,
    )
    buckets = arrivals.groupBy(
        "category", floor_to(last_seen, silence_ms).alias("span")
    ).agg(
        F.min(last_seen).alias("first_seen_ms"), F.max(last_seen).alias("last_seen_ms")
    )
    gap_ms = (
        lead("first_seen_ms").over(Window.partitionBy("category").orderBy("span"))
        - last_seen
    )
    flagged = buckets.withColumn("quiet", coalesce(gap_ms > silence_ms, lit(True)))
    return flagged.filter("quiet").select("category", "last_seen_ms")


def detect_spikes(
    records: DataFrame,
    first_arrival: Column,
    baseline_minutes: int = 30,
    num_stddevs: int = 3,
    min_count: int = 5,
) -> DataFrame:
    """Return minutes where a category's count is over ``num_stddevs`` standard deviations above its rolling mean.

    The baseline covers the preceding ``baseline_minutes``, counting empty minutes as 0. Detection starts
    once a full baseline has elapsed since ``first_arrival``. The comparison uses integer arithmetic, so
    floating-point error never flags a count that is exactly at the threshold.
    """
    minute_counts = records.groupBy(
        "category", window_start_ms("arrived_at", MINUTE_MS).alias("minute_start_ms")
    ).agg(F.count("*").alias("cnt"))
    baseline_ms = baseline_minutes * MINUTE_MS
    baseline_window = (
        Window.partitionBy("category")
        .orderBy("minute_start_ms")
        .rangeBetween(-baseline_ms, -1)
    )
    count = col("cnt").cast("decimal(15,0)")
    total = coalesce(F.sum(count).over(baseline_window), lit(0)).cast("decimal(17,0)")
    sum_of_squares = coalesce(F.sum(count * count).over(baseline_window), lit(0))
    scaled_stats = minute_counts.withColumns(
        {
            "total": total,
            "scaled_excess": (count * baseline_minutes - total).cast("decimal(18,0)"),
            "scaled_variance": sum_of_squares * baseline_minutes - total * total,
        }
    )
    excess = col("scaled_excess")
    variance = col("scaled_variance")
    return (
        scaled_stats.filter(
            col("minute_start_ms")
            >= window_start_ms(first_arrival, MINUTE_MS) + baseline_ms
        )
        .filter(
            (col("cnt") >= min_count)
            & (excess > 0)
            & (excess * excess > variance * num_stddevs**2)
        )
        .select(
            *minute_counts.columns,
            (col("total").cast("double") / baseline_minutes).alias("baseline_mean"),
            (sqrt(variance) / baseline_minutes).alias("baseline_sd"),
        )
    )
