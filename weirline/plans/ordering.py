"""Record orders, cut into blocks of bounded size.

A window partitioned by category or topic partition sorts all rows of a hot one in a single
task. An :class:`Ordering` adds a block to the order, so that tasks take a block each and
only one summary per block has to meet the others.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    from_json,
    lit,
    shiftright,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from weirline.records import ARRIVAL_ORDER
from weirline.session import get_shuffle_partitions

BLOCK_BITS = 14
TIME_BLOCKS_PER_TASK = 16
# Beyond so many blocks a wider cluster adds none, but more rows still do.
TIME_BLOCKS_FOR_WIDTH = 8_192
TIME_BLOCK_ROWS = 8_000_000
SAMPLES_PER_BOUNDARY = 200


@dataclass(frozen=True)
class Ordering:
    """The columns that rows are ordered by. If the first is a timestamp, ``cuts`` are where its blocks end."""

    keys: tuple[str, ...]
    cuts: tuple[int, ...] | None = None
    descending: bool = False

    def reversed(self) -> "Ordering":
        return replace(self, descending=not self.descending)

    def directed(self, *names: str) -> list[Column]:
        """Sort expressions in this order's direction, with nulls first either way."""
        return [
            (desc_nulls_first if self.descending else asc_nulls_first)(name)
            for name in names
        ]

    def with_block(self, rows: DataFrame, name: str = "block") -> DataFrame:
        """Add each row's block, which never falls as the keys rise.

        An instant heavy enough to fill a block becomes a cut, and is split further by the other keys.
        """
        if self.cuts is None:
            return rows.withColumn(name, shiftright(self.keys[0], BLOCK_BITS))
        timestamp, *middle, serial = self.keys
        edges = [edge for cut in self.cuts for edge in (cut, cut + 1)]
        on_a_cut = col(name).bitwiseAND(1) == 1
        finer = struct(*middle, shiftright(serial, BLOCK_BITS).alias(serial))
        block = struct(col(name).alias("bucket"), when(on_a_cut, finer).alias("finer"))
        return with_bucket(rows, name, unix_micros(timestamp), edges).withColumn(
            name, block
        )


def number_order(number: str) -> Ordering:
    """Order by an integer that is all but unique in its scope, so that a fixed range bounds a block."""
    return Ordering((number,))


def offset_order() -> Ordering:
    """The order of one topic partition."""
    return number_order("record_offset")


def time_order(rows: DataFrame, keys: Sequence[str] = ARRIVAL_ORDER) -> Ordering:
    """Order by a timestamp and further keys, the last of which is a unique integer.

    Traffic comes in bursts, so blocks are cut at quantiles of the timestamps in ``rows``.
    Finding those takes a count and one pass over that column.
    """
    total = rows.count()
    for_width = min(
        TIME_BLOCKS_PER_TASK * get_shuffle_partitions(rows.sparkSession),
        TIME_BLOCKS_FOR_WIDTH,
    )
    block_count = max(for_width, total // TIME_BLOCK_ROWS + 1)
    return Ordering(
        tuple(keys),
        estimate_quantile_boundaries(rows, unix_micros(keys[0]), block_count, total),
    )


def estimate_quantile_boundaries(
    rows: DataFrame, number: Column, parts: int, total: int
) -> tuple[int, ...]:
    """Fewer than ``parts`` distinct values that cut ``number``, in ``total`` rows, into parts of about equal size.

    They are estimated from a sample of bounded size. Cuts only balance work; no result depends on them.
    """
    sample = rows.select(number.alias("number")).sample(
        min(1.0, SAMPLES_PER_BOUNDARY * parts / max(1, total)), seed=0
    )
    shares = [part / parts for part in range(1, parts)]
    quantiles = sample.approxQuantile("number", shares, min(0.01, 0.1 / parts))
    return tuple(sorted(set(map(int, quantiles))))


def with_bucket(
    rows: DataFrame, name: str, number: Column, edges: Sequence[int]
) -> DataFrame:
    """Add how many of the ascending ``edges`` are at or below ``number``.

    This is a binary search with one projection per step, which keeps it in generated code.
    """
    table = from_json(lit(json.dumps(edges)), "array<bigint>")
    found = col(name)
    rows = rows.withColumn(name, lit(0))
    for bit in reversed(range(len(edges).bit_length())):
        further = found + (1 << bit)
        rows = rows.withColumn(
            name,
            when(try_element_at(table, further) <= number, further).otherwise(found),
        )
    return rows
