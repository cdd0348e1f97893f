"""Streaming jobs for topic-to-topic transformations."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from weirline.operators.payloads import keeping_original_key
from weirline.operators.transforms import deduplicate_sends, map_values, select_key
from weirline.plans.groups import map_sorted_groups
from weirline.records import POSITION_KEY, get_extra_identity_columns
from weirline.sources.folders import Folder
from weirline.sources.journal import Commit
from weirline.streaming.job import RESULTS, StreamJob
from weirline.streaming.quarantine import QuarantiningJob
from weirline.streaming.state import StateStore

log = logging.getLogger(__name__)


class TransformJob(StreamJob):
    """Applies an optional transform to each batch and writes it exactly once, partitioned by ``partition_by``."""

    def __init__(
        self,
        folder: Folder,
        transform: Callable[[DataFrame], DataFrame] = lambda records: records,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(folder)
        self.transform = transform
        self.partition_by = partition_by

    def process(self, records: DataFrame, commit: Commit) -> None:
        commit.append(RESULTS, self.transform(records), self.partition_by)

    def follow_results(self) -> DataFrame:
        """Return the results as a stream for a downstream job."""
        return self.journal.stream(RESULTS)


class RekeyJob(QuarantiningJob):
    """Rekeys each record by its category, preserving the original key in the payload."""

    def process_checked(self, records: DataFrame, commit: Commit) -> None:
        with_original_key_df = map_values(
            records.filter(~col("malformed")), keeping_original_key
        )
        commit.append(
            RESULTS,
            select_key(with_original_key_df, lambda key, value: col("category")).drop(
                "category", "malformed"
            ),
        )


class DeduplicationJob(StreamJob):
    """Deduplicates records by ``send_id``, keeping the first arrival no matter how late its duplicates arrive."""

    drops_copies = False
    # Each send_id is stored only once, so the merge is a no-op.
    SENT = StateStore("sent", ["send_id"], lambda df: df)

    def process(self, records: DataFrame, commit: Commit) -> None:
        deduplicated_df = commit.share(deduplicate_sends(records))
        if (seen_df := self.SENT.lookup(self.journal, deduplicated_df)) is not None:
            # Duplicates share the same created_at, so files containing only older sends can be skipped.
            min_created_at_us = deduplicated_df.agg(
                F.min(unix_micros("created_at"))
            ).first()[0]
            recent_df = seen_df.filter(
                col("created_at")
                >= timestamp_micros(lit(min_created_at_us).cast("bigint"))
            )
            deduplicated_df = commit.share(
                deduplicated_df.join(
                    recent_df.select("send_id"), "send_id", "left_anti"
                )
            )
        commit.append(RESULTS, deduplicated_df.drop("send_id"))
        self.SENT.upsert(commit, deduplicated_df.select("send_id", "created_at"))


class ForEachJob(StreamJob):
    """A sink that runs an action for each record on the executors. Retrying a batch repeats its actions.

    The action receives a named tuple. If the action is also a context manager, it is entered once per task and must
    persist its work by the time it exits. Each partition is processed in offset order, and therefore by one task per
    batch. If order does not matter, pass ``ordered=False`` to distribute records across all tasks.
    """

    def __init__(
        self, folder: Folder, action: Callable[[Any], None], *, ordered: bool = True
    ):
        super().__init__(folder)
        self.action = action
        self.ordered = ordered

    def process(self, records: DataFrame, commit: Commit) -> None:
        action = self.action
        sort_columns = ["record_offset", *get_extra_identity_columns(records.columns)]

        def apply_action(_key: tuple, group_records: Iterable) -> tuple:
            for record in group_records:
                action(record)
            return ()

        def get_action_context() -> AbstractContextManager:
            return (
                action if isinstance(action, AbstractContextManager) else nullcontext()
            )

        group_keys = ["partition_id"] if self.ordered else POSITION_KEY
        side_effects_df = map_sorted_groups(
            records,
            group_keys,
            sort_columns,
            records.columns,
            apply_action,
            records.select(*group_keys).schema,
            get_action_context,
        )
        side_effects_df.write.format("noop").mode("append").save()


class ObservedCopyJob(StreamJob):
    """Copies every row unchanged and collects metrics in the same pass as the write."""

    drops_copies = False

    def __init__(self, folder: Folder, metrics: Mapping[str, Column]):
        super().__init__(folder)
        self.aggregates = [aggregate.alias(name) for name, aggregate in metrics.items()]

    def process(self, records: DataFrame, commit: Commit) -> None:
        observation = Observation()
        commit.append(RESULTS, records.observe(observation, *self.aggregates))
        commit.flush()
        log.info("batch %d passed: %s", commit.number, observation.get)
        metrics_schema = records.agg(*self.aggregates).schema
        metric_columns = (
            lit(observation.get[field.name]).cast(field.dataType).alias(field.name)
            for field in metrics_schema
        )
        commit.append(
            "metrics",
            records.sparkSession.range(1, numPartitions=1).select(*metric_columns),
        )

    def metrics(self) -> DataFrame:
        """Return one row of metrics per batch."""
        return self.journal.read("metrics")
