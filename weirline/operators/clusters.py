"""Group error records into clusters by category and arrival batch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    lit,
    row_number,
    sort_array,
    struct,
)

from weirline.functions.times import SECOND_MS, window_start_ms
from weirline.plans.joins import join_null_safe
from weirline.plans.shapes import cut_lineage
from weirline.records import ARRIVAL_ORDER

BATCH_MS = 5 * SECOND_MS
CLUSTER_KEY = ("batch_start_ms", "category")


def batch_start(batch_ms: int = BATCH_MS) -> Column:
    """Return the start time of the epoch-aligned batch in which a record arrived."""
    return window_start_ms("arrived_at", batch_ms).alias("batch_start_ms")


def compute_cluster_sizes(members: DataFrame) -> DataFrame:
    """Compute each cluster's ``cluster_size`` without collecting its members."""
    return members.groupBy(*CLUSTER_KEY).agg(count("*").alias("cluster_size"))


def get_first_members(members: DataFrame, max_members: int) -> DataFrame:
    """Return each cluster's first ``max_members`` records by arrival, with ``member_no`` and the full ``cluster_size``.

    Spark also applies the limit before the shuffle, so a skewed cluster is never shuffled in full to one task.
    """
    arrival_window = Window.partitionBy(*CLUSTER_KEY).orderBy(*ARRIVAL_ORDER)
    first_members = members.withColumn(
        "member_no", row_number().over(arrival_window)
    ).filter(col("member_no") <= max_members)
    return join_null_safe(first_members, compute_cluster_sizes(members), CLUSTER_KEY)


def compute_batch_sizes(records: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """Compute the ``batch_size`` of every batch from the first arrival to the last, including empty batches."""
    sizes = cut_lineage(
        records.groupBy(batch_start(batch_ms)).agg(count("*").alias("batch_size"))
    )
    first_start_ms, last_start_ms = sizes.agg(
        F.min("batch_start_ms"), F.max("batch_start_ms")
    ).first()
    if first_start_ms is None:
        return sizes
    all_batches = records.sparkSession.range(
        first_start_ms, last_start_ms + 1, batch_ms
    ).toDF("batch_start_ms")
    return all_batches.join(sizes, "batch_start_ms", "left").fillna({"batch_size": 0})


def cluster_polls(elements: DataFrame) -> DataFrame:
    """Aggregate payloads by poll and category into a JSON array (``errors``), in the order received.

    Each cluster comes from a single poll, so it is never larger than its source row.
    """
    payloads = sort_array(collect_list(struct("element_no", "record_value")))[
        "record_value"
    ]
    return elements.groupBy("batch_id", "category", "consumer_name", "poll_size").agg(
        count("*").cast("int").alias("cluster_size"),
        concat(lit("["), array_join(payloads, ","), lit("]")).alias("errors"),
    )
