"""Exact deduplication of redelivered records, with no time limit.

On a stream, Spark's ``dropDuplicates`` needs either a state entry per record or a watermark that drops
late records. Offsets are dense, so a bitmap with one bit per record is enough here. The bitmap is rarely read:
a batch whose offsets all exceed their partition's previous maximum cannot contain already processed records.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, expr, lit, shiftright

from weirline.plans.shapes import union_optional
from weirline.records import POSITION_KEY, get_extra_identity_columns
from weirline.sources.journal import Commit
from weirline.streaming.state import create_aggregating_store

SEEN_OFFSETS_TABLE = "seen_offsets"
HIGHEST_OFFSETS_TABLE = "highest_offsets"


def deduplicate_batch(
    batch_df: DataFrame, commit: Commit, enrich: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Drop duplicate and previously committed records, and return the rest enriched and cached for the commit.

    Rows exploded from one source record arrive in the same batch, so they share that record's bit in the bitmap.
    """
    partition_columns = [
        name for name in ("topic", "partition_id") if name in batch_df.columns
    ]
    bitmap_store = create_aggregating_store(
        SEEN_OFFSETS_TABLE, [*partition_columns, "word"], bit_or
    )
    records = commit.share(
        enrich(
            batch_df.dropDuplicates(
                [*POSITION_KEY, *get_extra_identity_columns(batch_df.columns)]
            )
        )
    )
    bits_df = records.select(
        *partition_columns, _word(), _offset_bitmask().alias("bits")
    )
    if not _update_offsets_and_check_overlap(records, partition_columns, commit):
        commit.append(SEEN_OFFSETS_TABLE, bitmap_store.merge(bits_df))
        return records

    bitmap_store.upsert(commit, bitmap_store.merge(bits_df))
    joined_df = records.select("*", _word()).join(
        bitmap_store.lookup(commit.journal, bits_df), bitmap_store.keys, "left"
    )
    return commit.share(
        joined_df.filter(
            coalesce("bits", lit(0)).bitwiseAND(_offset_bitmask()) == 0
        ).select(records.columns)
    )


def _update_offsets_and_check_overlap(
    records: DataFrame, partition_columns: list[str], commit: Commit
) -> bool:
    """Save each partition's new maximum offset and return whether any record is at or below the previous one."""
    previous_offsets_df = commit.journal.find(HIGHEST_OFFSETS_TABLE)
    offsets_df = union_optional(
        records.select(
            *partition_columns,
            "record_offset",
            lit(None).cast("bigint").alias("highest")
        ),
        previous_offsets_df,
    )
    offset_stats_df = offsets_df.groupBy(*partition_columns).agg(
        (F.min("record_offset") <= F.max("highest")).alias("reaches_back"),
        F.max(coalesce("record_offset", "highest")).alias("highest"),
    )
    commit.replace(HIGHEST_OFFSETS_TABLE, offset_stats_df.drop("reaches_back"))
    return (
        previous_offsets_df is not None
        and not offset_stats_df.filter("reaches_back").isEmpty()
    )


def _word() -> Column:
    return shiftright("record_offset", 6).alias("word")


def _offset_bitmask() -> Column:
    return expr("shiftleft(1L, int(record_offset & 63))")
