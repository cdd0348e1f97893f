"""Streaming jobs that group records into error clusters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    current_timestamp,
    lit,
    unix_millis,
)

from weirline.operators import clusters
from weirline.operators.clusters import BATCH_MS, CLUSTER_KEY
from weirline.operators.payloads import keeping_original_key, with_category
from weirline.operators.transforms import (
    map_values,
    select_with_identity,
    explode_batches,
)
from weirline.plans.joins import join_summaries
from weirline.plans.ordering import time_order
from weirline.plans.scans import with_row_numbers
from weirline.records import ARRIVAL_ORDER, KEY_AND_VALUE, POSITION
from weirline.sources.folders import Folder
from weirline.sources.journal import Commit
from weirline.streaming.job import RESULTS, StreamJob
from weirline.streaming.quarantine import QuarantiningJob
from weirline.streaming.state import create_aggregating_store

CLUSTER_SIZES = create_aggregating_store("cluster_sizes", CLUSTER_KEY)
BATCH_SIZES = create_aggregating_store("batch_sizes", ["batch_start_ms"])


class BufferedClusterJob(QuarantiningJob):
    """Clusters payloads by category and arrival-time window, tagging each with its original key.

    A cluster is stored as one numbered row per member, so it has no size limit and can
    span micro-batches. Input must be delivered in arrival order.
    """

    spans_continue = True

    def __init__(
        self, folder: Folder, batch_ms: int = BATCH_MS, *, strict: bool = False
    ):
        super().__init__(folder, strict=strict)
        self.batch_start = clusters.batch_start(batch_ms)

    def prepare(self, records: DataFrame) -> DataFrame:
        return select_with_identity(
            records, *ARRIVAL_ORDER, *KEY_AND_VALUE, self.batch_start
        )

    def process_checked(self, records: DataFrame, commit: Commit) -> None:
        members = records.filter(~col("malformed")).drop("malformed")
        window_start = col("batch_start_ms")
        min_window_start, max_window_start = members.agg(
            F.min(window_start), F.max(window_start)
        ).first()
        if (prior_sizes := self.journal.find(CLUSTER_SIZES.name)) is not None:
            prior_sizes = CLUSTER_SIZES.merge(
                prior_sizes.filter(window_start >= min_window_start)
            )
            prior_sizes = prior_sizes.withColumnRenamed("cluster_size", "member_no")
        numbered_df = with_row_numbers(
            members,
            CLUSTER_KEY,
            time_order(members),
            "member_no",
            prior_sizes,
            last="cluster_size",
        )
        may_grow = (
            window_start.eqNullSafe(max_window_start) & lit(self.spans_continue)
        ).cast("int")
        tagged_df = map_values(numbered_df, keeping_original_key)
        commit.append(RESULTS, tagged_df.withColumn("may_grow", may_grow), ["may_grow"])
        CLUSTER_SIZES.upsert(commit, clusters.compute_cluster_sizes(members))
        BATCH_SIZES.upsert(
            commit,
            records.groupBy("batch_start_ms").agg(count("*").alias("batch_size")),
        )

    def results(self) -> DataFrame:
        """Return every member with its ``member_no`` and cluster size.

        Only clusters in a micro-batch's last window can grow after being written, so only those need the size join.
        """
        members = super().results()
        open_members = members.filter("may_grow = 1").drop("cluster_size")
        updated_members = join_summaries(
            open_members, CLUSTER_SIZES.read(self.journal), CLUSTER_KEY, "cluster_size"
        )
        return (
            members.filter("may_grow = 0").unionByName(updated_members).drop("may_grow")
        )

    def batch_sizes(self) -> DataFrame:
        """Return the record count per batch, including malformed records."""
        return BATCH_SIZES.read(self.journal)


class LiveClusterJob(BufferedClusterJob):
    """Clusters by processing time: each micro-batch is one batch, identified by its trigger timestamp."""

    spans_continue = False

    def __init__(self, folder: Folder, *, strict: bool = False):
        super().__init__(folder, strict=strict)
        self.batch_start = unix_millis(current_timestamp()).alias("batch_start_ms")


class PolledClusterJob(QuarantiningJob):
    """Clusters the payloads of each poll by category. Each input row represents one poll."""

    drops_copies = False

    def prepare(self, records: DataFrame) -> DataFrame:
        return explode_batches(
            records.withColumn("poll_size", array_size("polled_records")),
            "polled_records",
        )

    def process(self, records: DataFrame, commit: Commit) -> None:
        super().process(commit.share(records), commit)

    def process_checked(self, records: DataFrame, commit: Commit) -> None:
        commit.append(
            RESULTS, clusters.cluster_polls(records.filter(~col("malformed")))
        )


class ClusterSizeJob(StreamJob):
    """Tracks only the size of each cluster. Input may arrive in any order."""

    def __init__(self, folder: Folder, batch_ms: int = BATCH_MS):
        super().__init__(folder)
        self.batch_start = clusters.batch_start(batch_ms)

    def prepare(self, records: DataFrame) -> DataFrame:
        return select_with_identity(
            with_category(records).filter(~col("malformed")),
            *POSITION,
            self.batch_start,
            "category",
        )

    def process(self, records: DataFrame, commit: Commit) -> None:
        CLUSTER_SIZES.upsert(commit, clusters.compute_cluster_sizes(records))

    def results(self) -> DataFrame:
        return CLUSTER_SIZES.read(self.journal)
