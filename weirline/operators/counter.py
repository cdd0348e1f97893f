"""Number records by the size of a per-partition key set that is flushed when it reaches a threshold.

Each flush position depends on the previous one, which appears to require sequential processing.
However, for any initial key set, a block's first flush can only occur at one of its first
``flush_at`` distinct keys, and the state after that is independent of the initial set. So:

1. in parallel, compute each block's final key set for every possible first flush;
2. scan these small summaries once to resolve each block's actual initial key set;
3. number the records in each block, again in parallel.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.types import StructType

from weirline.functions.payload import put_field
from weirline.plans.groups import map_sorted_groups
from weirline.plans.ordering import offset_order
from weirline.plans.shapes import union_optional
from weirline.records import (
    COUNTER_FIELD,
    POSITION,
    POSITION_KEY,
    get_extra_identity_columns,
)

_BLOCK_KEY = ("partition_id", "block")
_SUMMARY_SCHEMA = "partition_id bigint, block bigint, first_keys array<string>, endings array<array<string>>"
_KEY_SET_SCHEMA = "partition_id bigint, block bigint, held array<string>"


@dataclass(frozen=True)
class CounterRules:
    """Counter settings: the flush threshold, the key set sizes that drop a record, and the flush marker record."""

    flush_at: int = 10
    drop_every: int = 3
    flush_key: str = "doomedk"
    flush_value: str = "doomedv"


def key_sets(
    records: DataFrame, rules: CounterRules, previous_state: DataFrame | None = None
) -> DataFrame:
    """Return the initial key set of each block and the final key set of each partition as ``held``.

    Final key sets have a null ``block`` and serve as ``previous_state`` for the next batch.
    """
    summaries = map_sorted_groups(
        offset_order().with_block(records),
        _BLOCK_KEY,
        ["record_offset", *get_extra_identity_columns(records.columns)],
        ["record_key"],
        partial(_summarize_block, rules.flush_at),
        StructType.fromDDL(_SUMMARY_SCHEMA),
    )
    return map_sorted_groups(
        union_optional(
            summaries.withColumn("held", lit(None).cast("array<string>")),
            previous_state,
        ),
        ["partition_id"],
        ["block"],
        ["block", "first_keys", "endings", "held"],
        partial(_propagate_key_sets, rules.flush_at),
        StructType.fromDDL(_KEY_SET_SCHEMA),
    )


def count_records(
    records: DataFrame, block_key_sets: DataFrame, rules: CounterRules
) -> DataFrame:
    """Return the emitted records as ``out_key``, ``counter`` and ``out_value``, given their :func:`key_sets`.

    Only identity columns and keys are sent to Python workers. The resulting sizes are joined back to the payloads.
    """
    identity_columns = [*POSITION_KEY, *get_extra_identity_columns(records.columns)]
    # Explode to one row per key: Spark's Arrow writer rescans consecutive null lists for every row it appends.
    initial_keys = block_key_sets.dropna(subset="block").select(
        *_BLOCK_KEY, explode("held").alias("record_key")
    )
    sizes = map_sorted_groups(
        union_optional(offset_order().with_block(records), initial_keys),
        _BLOCK_KEY,
        identity_columns,
        [*identity_columns, "record_key"],
        partial(_compute_key_set_sizes, rules.flush_at, attrgetter(*identity_columns)),
        records.select(
            *identity_columns, lit(0).alias("store_size")
        ).schema.toNullable(),
    )
    records_with_size = records.join(sizes, identity_columns)
    size = col("store_size")
    is_flush = size == rules.flush_at
    value_with_counter = put_field(
        col("record_value"), COUNTER_FIELD, size.cast("string")
    )
    return records_with_size.filter(is_flush | (size % rules.drop_every != 0)).select(
        *POSITION,
        when(is_flush, rules.flush_key).otherwise(col("record_key")).alias("out_key"),
        when(~is_flush, size.cast("string")).alias("counter"),
        when(is_flush, rules.flush_value)
        .otherwise(value_with_counter)
        .alias("out_value"),
    )


def _summarize_block(flush_at: int, block: tuple, records: Iterable) -> Iterator[tuple]:
    """Yield a block's first distinct keys and the final key set that results from a flush at each one."""
    keys = [record.record_key for record in records]
    first_indices: dict[str, int] = {}
    for index, key in enumerate(keys):
        first_indices.setdefault(key, index)
        if len(first_indices) == flush_at:
            break
    cache: dict[int, list[str]] = {}
    yield *block, list(first_indices), [
        _keys_after_flush(keys, index, flush_at, cache)
        for index in first_indices.values()
    ]


def _keys_after_flush(
    keys: list[str], flush_index: int, flush_at: int, cache: dict[int, list[str]]
) -> list[str]:
    """Return the block's final key set after a flush at ``flush_index``, stopping early at a cached flush."""
    key_set, flush_indices = set(), [flush_index]
    for index in range(flush_index + 1, len(keys)):
        key_set.add(keys[index])
        if len(key_set) == flush_at:
            key_set.clear()
            flush_indices.append(index)
            if index in cache:
                break
    final_keys = cache.get(flush_indices[-1], sorted(key_set))
    cache.update(dict.fromkeys(flush_indices, final_keys))
    return final_keys


def _propagate_key_sets(
    flush_at: int, partition: tuple, summaries: Iterable
) -> Iterator[tuple]:
    key_set = set()
    for summary in summaries:
        if summary.block is None:
            key_set = set(summary.held)
            continue
        yield *partition, summary.block, sorted(key_set)
        for key, final_keys in zip(summary.first_keys, summary.endings):
            key_set.add(key)
            if len(key_set) == flush_at:
                key_set = set(final_keys)
                break
    yield *partition, None, sorted(key_set)


def _compute_key_set_sizes(
    flush_at: int, identity_of: Callable, _block: tuple, rows: Iterator
) -> Iterator[tuple]:
    """Yield each record's identity and key set size. The block's initial keys have null offsets, so they sort first."""
    key_set = set()
    for row in rows:
        key_set.add(row.record_key)
        if row.record_offset is None:
            continue
        yield *identity_of(row), len(key_set)
        if len(key_set) == flush_at:
            key_set.clear()
