"""Simulate a consumer that polls at a fixed interval with a maximum number of records per poll."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lead, least, lit, unix_millis

from weirline.functions.times import floor_div
from weirline.operators.clusters import BATCH_MS
from weirline.plans.ordering import Ordering
from weirline.plans.scans import with_row_numbers
from weirline.plans.shapes import explode_range

POLL_LIMIT = 500


def simulate_polls(
    records: DataFrame,
    order: Ordering,
    interval_ms: int = BATCH_MS,
    limit: int = POLL_LIMIT,
) -> DataFrame:
    """Return each non-empty poll with its size, its first record, that record's wait time and the remaining backlog.

    Poll ``n`` covers ``limit`` slots starting at ``n * limit``. Each record is assigned the slot after the
    previous record's, or the first slot of the next poll if that is later. Its slot is therefore its row
    number in arrival order plus a running maximum, so polls do not have to be computed sequentially.
    """
    arrived_ms = unix_millis("arrived_at")
    arrivals = records.groupBy(
        (floor_div(arrived_ms, interval_ms) + 1).alias("first_poll")
    ).count()

    # This unpartitioned window has only one row per poll interval, regardless of record volume.
    poll_window = Window.orderBy("first_poll")
    queue_states = (
        arrivals.withColumn("arrived", F.sum("count").over(poll_window))
        .withColumn(
            "skipped",
            F.max(col("first_poll") * limit - col("arrived") + col("count")).over(
                poll_window
            ),
        )
        .withColumn("end_slot", col("skipped") + col("arrived"))
        .withColumn(
            "last_poll",
            least(
                floor_div(col("end_slot") - 1, limit),
                lead("first_poll").over(poll_window) - 1,
            ),
        )
    )
    pending_count = col("end_slot") - col("poll") * limit
    polls = explode_range(queue_states, "first_poll", "last_poll", "poll").select(
        (col("poll") * interval_ms).alias("poll_ms"),
        least(pending_count, lit(limit)).alias("poll_size"),
        greatest(pending_count - limit, lit(0)).alias("backlog"),
        (col("poll") * limit - col("skipped") + 1).alias("place"),
    )
    return polls.join(with_row_numbers(records, [], order, "place"), "place").select(
        "poll_ms",
        "poll_size",
        col("partition_id").alias("first_partition_id"),
        col("record_offset").alias("first_offset"),
        (col("poll_ms") - arrived_ms).alias("max_wait_ms"),
        "backlog",
    )
