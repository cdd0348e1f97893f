"""Streaming jobs that maintain a key-value store per topic partition."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from weirline.operators import stores
from weirline.operators.calls import OUTCOME_COLUMNS, RECOVERABLE, Call
from weirline.operators.counter import CounterRules, count_records, key_sets
from weirline.operators.payloads import with_fields
from weirline.operators.recovery import (
    summarize_partition_progress,
    build_error_store_entries,
)
from weirline.operators.routing import stop_on_fatal
from weirline.operators.transforms import select_with_identity
from weirline.plans.joins import broadcast_if_small
from weirline.plans.shapes import cut_lineage, union_optional
from weirline.records import (
    CATEGORY_FIELD,
    KEY_AND_VALUE,
    POSITION,
    POSITION_KEY,
    get_extra_identity_columns,
)
from weirline.session import get_shuffle_partitions
from weirline.sources.folders import Folder
from weirline.sources.journal import Commit
from weirline.streaming.job import RESULTS, StreamJob
from weirline.streaming.quarantine import QuarantiningJob
from weirline.streaming.state import StateStore

log = logging.getLogger(__name__)

ENTRIES_STORE = StateStore("entries", stores.STORE_KEY, stores.latest_entries)


class StoreJob(StreamJob):
    """Base class for jobs whose results are the entries of their key-value stores."""

    def load(self, entries_df: DataFrame) -> None:
        """Bootstrap a new job from existing store entries. This is a no-op once the job has run."""
        self.journal.open_with(ENTRIES_STORE.name, entries_df)

    def results(self) -> DataFrame:
        return stores.drop_tombstones(ENTRIES_STORE.read(self.journal))


class LatestValueJob(StoreJob):
    """Stores the latest value for each key. A null value is a tombstone that deletes the key.

    The highest offset wins, so duplicates and out-of-order input do not affect the result.
    """

    drops_copies = False

    def process(self, records: DataFrame, commit: Commit) -> None:
        ENTRIES_STORE.upsert(
            commit, stores.latest_entries(stores.to_store_entries(records))
        )


class ErrorStoreJob(StoreJob):
    """Stores the latest value with a recoverable failure for each key. A fatal outcome stops the job."""

    def __init__(self, folder: Folder, call: Call):
        super().__init__(folder)
        self.call = call

    def process(self, records: DataFrame, commit: Commit) -> None:
        failed_df = stop_on_fatal(self.call(records)).filter(
            col("outcome") == RECOVERABLE
        )
        ENTRIES_STORE.upsert(
            commit, stores.latest_entries(stores.to_store_entries(failed_df))
        )


class RecoveryJob(StoreJob):
    """Writes recoverable failures to an error store, processing each partition independently in offset order.

    After each start, a partition's first record drains its store. A fatal outcome stops the partition
    and discards that record's writes; the record and all later ones are held in a backlog.

    Each job instance is one *start*, whose number is saved in the job's folder. It processes the backlog first, even
    without new input. The ``calls`` column gives the call each record's attempt count, including the current attempt.

    Calls within a batch run in parallel, so some are made for records after a fatal one. Their outcomes
    are saved with them in the backlog, so only the call that stopped a partition is ever retried.
    """

    def __init__(self, folder: Folder, call: Call):
        super().__init__(folder)
        self.call = call
        self.start_no: int | None = None

    def process(self, records: DataFrame, commit: Commit) -> None:
        commit.marks["start"] = self.start_no
        null_outcomes = dict.fromkeys(OUTCOME_COLUMNS, lit(None).cast("string"))
        new_df = records.withColumns({"calls": lit(1), **null_outcomes})
        commit.append(
            "waiting", self._advance(new_df, self.journal.find("partitions"), commit)
        )

    def drained(self) -> DataFrame:
        """Return the entries drained from the stores, each with the ``start_no`` and offset of its drain."""
        return self.journal.read("drained")

    def stops(self) -> DataFrame:
        """Return the fatal record blocking each stopped partition."""
        return (
            self.journal.read("partitions")
            .dropna(subset="stop_offset")
            .drop("drain_offset")
        )

    def waiting(self) -> DataFrame:
        """Return the backlog of records to process on the next start."""
        return self.journal.read("waiting").drop("calls", *OUTCOME_COLUMNS)

    def resume(self) -> None:
        """Assign the start number and process the backlog, once per instance. Called automatically when the job runs."""
        if self.start_no is None:
            start_no = self.journal.marks().get("start", 0) + 1
            if (backlog_df := self.journal.find("waiting")) is not None:
                with self.journal.commit(start=start_no) as commit:
                    commit.replace("waiting", self._advance(backlog_df, None, commit))
            self.start_no = start_no

    def _start(self, records: DataFrame, **trigger_options) -> StreamingQuery:
        self.resume()
        return super()._start(records, **trigger_options)

    def _advance(
        self, records: DataFrame, previous_progress_df: DataFrame | None, commit: Commit
    ) -> DataFrame:
        """Process records up to each partition's stop offset and return the rest as backlog.

        ``previous_progress_df`` holds each partition's progress since the current start.
        """
        outcomes_df = self._call_due(records, previous_progress_df)
        offset = col("record_offset")
        stop_offset = col("stop_offset")
        progress_df = broadcast_if_small(
            summarize_partition_progress(outcomes_df, previous_progress_df)
        )
        commit.replace("partitions", progress_df.drop("new"))
        stopped_partition_count, new_partition_count = progress_df.agg(
            count(stop_offset), count_if("new")
        ).first()
        if stopped_partition_count:
            log.error(
                "%d partitions stand at a fatal call; see %s",
                stopped_partition_count,
                self.journal.folder.uri,
            )

        joined_df = outcomes_df.join(
            progress_df.select("partition_id", "stop_offset"), "partition_id"
        )
        changes_df = build_error_store_entries(
            joined_df.filter(stop_offset.isNull() | (offset < stop_offset))
        )
        if new_partition_count or previous_progress_df is None:
            changes_df = union_optional(
                changes_df,
                self._drain(progress_df.filter("new"), changes_df.limit(0), commit),
            )
        ENTRIES_STORE.upsert(commit, stores.latest_entries(changes_df))

        outcome = col("outcome")
        is_stop_record = offset == stop_offset
        retry_columns = {
            "calls": col("calls") + is_stop_record.cast("int"),
            "outcome": when(~is_stop_record, outcome),
        }
        return (
            joined_df.filter((offset >= stop_offset) | outcome.isNull())
            .withColumns(retry_columns)
            .select(records.columns)
        )

    def _drain(
        self, new_partitions_df: DataFrame, empty_entries_df: DataFrame, commit: Commit
    ) -> DataFrame:
        """Drain the stores of partitions whose first record was not fatal, and return tombstones for their entries."""
        partitions_df = new_partitions_df.filter(
            ~col("stop_offset").eqNullSafe(col("drain_offset"))
        )
        partitions_df = partitions_df.select(
            "partition_id", lit(commit.marks["start"]).alias("start_no"), "drain_offset"
        )
        entries_df = union_optional(
            empty_entries_df, self.journal.find(ENTRIES_STORE.name)
        ).join(partitions_df, "partition_id", "left_semi")
        drained_df = commit.share(
            stores.drop_tombstones(stores.latest_entries(entries_df)).join(
                partitions_df, "partition_id"
            )
        )
        commit.append("drained", drained_df)
        return drained_df.select(
            *stores.STORE_KEY, col("drain_offset").alias("source_offset")
        )

    def _call_due(
        self, records: DataFrame, previous_progress_df: DataFrame | None
    ) -> DataFrame:
        """Apply the call to records with no outcome yet, skipping partitions that stopped in an earlier batch."""
        needs_call = col("outcome").isNull()
        candidates_df = records
        if previous_progress_df is not None:
            stop_offsets_df = broadcast_if_small(
                previous_progress_df.select("partition_id", "stop_offset")
            )
            needs_call = needs_call & col("stop_offset").isNull()
            candidates_df = records.join(stop_offsets_df, "partition_id", "left")
        outcomes_df = self.call(
            candidates_df.filter(needs_call).drop("stop_offset", *OUTCOME_COLUMNS)
        )
        # Truncate the lineage: a cache would repeat calls after executor loss, risking inconsistent outcomes across tables.
        return cut_lineage(
            union_optional(outcomes_df, candidates_df.filter(~needs_call)).select(
                records.columns
            )
        )


class StoreSizeJob(StreamJob):
    """Emits the exact size of a partition's store after each record. Requires offset order within each partition."""

    def prepare(self, records: DataFrame) -> DataFrame:
        value_placeholder = when(col("record_value").isNotNull(), "").alias(
            "record_value"
        )
        return select_with_identity(records, *POSITION, "record_key", value_placeholder)

    def process(self, records: DataFrame, commit: Commit) -> None:
        entries_df = ENTRIES_STORE.lookup(
            self.journal, stores.to_store_entries(records)
        )
        previous_sizes_df = self.journal.find("last_sizes")
        changes_df = commit.share(
            stores.with_size_changes(
                records,
                None if entries_df is None else stores.drop_tombstones(entries_df),
            )
        )
        sizes_and_deltas_df = union_optional(
            changes_df.select("partition_id", col("size_change").alias("store_size")),
            previous_sizes_df,
        )
        commit.append(
            RESULTS,
            stores.store_sizes(changes_df, previous_sizes_df).select(
                *POSITION, "store_size"
            ),
        )
        commit.replace(
            "last_sizes",
            sizes_and_deltas_df.groupBy("partition_id").agg(
                F.sum("store_size").alias("store_size")
            ),
        )
        ENTRIES_STORE.upsert(
            commit, stores.latest_entries(stores.to_store_entries(records))
        )


class CounterJob(QuarantiningJob):
    """Numbers records by the size of their partition's key set. Requires offset order within each partition.

    Records with a null key, or a value that is not a JSON object, are quarantined and not counted.
    """

    def __init__(
        self,
        folder: Folder,
        rules: CounterRules = CounterRules(),
        *,
        strict: bool = False,
    ):
        super().__init__(folder, strict=strict)
        self.rules = rules

    def prepare(self, records: DataFrame) -> DataFrame:
        return select_with_identity(records, *POSITION, *KEY_AND_VALUE)

    def enrich(self, records: DataFrame) -> DataFrame:
        is_malformed = col("record_key").isNull() | col("fields").isNull()
        flagged_df = (
            with_fields(records, CATEGORY_FIELD)
            .withColumn("malformed", is_malformed)
            .drop("fields")
        )
        # Deduplication already partitioned the batch this way, so this adds no shuffle. It prevents partition
        # coalescing, which would force the join with the key set sizes to shuffle every payload again.
        identity_columns = [*POSITION_KEY, *get_extra_identity_columns(records.columns)]
        return flagged_df.repartition(
            get_shuffle_partitions(records.sparkSession), *identity_columns
        )

    def process_checked(self, records: DataFrame, commit: Commit) -> None:
        valid_df = records.filter(~col("malformed"))
        # This also materializes the cached batch, which each of the commit's parallel writes would otherwise compute.
        key_sets_df = cut_lineage(
            key_sets(valid_df, self.rules, self.journal.find("key_sets"))
        )
        commit.append(RESULTS, count_records(valid_df, key_sets_df, self.rules))
        commit.replace("key_sets", key_sets_df.filter(col("block").isNull()))
