"""Skew-tolerant joins that broadcast only inputs known to be small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from weirline.plans.shapes import cut_lineage

BROADCAST_ROWS = 100_000
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 1_000
# Number of 64-bit words in the ``likely_matches`` bitmap, which also caps the number of rows it broadcasts.
BITMAP_WORDS = 2**20


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of at most ``max_rows`` rows. Larger inputs use a shuffle join."""
    rows = cut_lineage(rows)
    return broadcast(rows) if rows.count() <= max_rows else rows


def likely_matches(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to keys in ``build_side`` without shuffling them. A few false positives may remain.

    Each key of ``build_side`` sets one bit in a fixed-size Bloom filter. Use this before an exact join or aggregate.
    """
    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", expr("1L"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = build_side.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality on the join keys."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_summaries(
    rows: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    size_column: str,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Join each row to its group's single summary row, without shuffling a hot group into one task.

    ``size_column`` holds each group's row count. The ``max_hot_keys`` largest groups use a broadcast join, so their
    rows are not shuffled. The rest use a shuffle join, and each has less than ``1 / max_hot_keys`` of all rows.
    """
    hot_summaries = broadcast(
        summaries.orderBy(desc(size_column), *keys).limit(max_hot_keys)
    )
    cold_rows = join_null_safe(rows, hot_summaries, keys, "left_anti")
    return join_null_safe(rows, hot_summaries, keys).unionByName(
        join_null_safe(cold_rows, summaries, keys)
    )


def join_salted(
    rows: DataFrame, details: DataFrame, key: str, rows_per_task: int = ROWS_PER_SALT
) -> DataFrame:
    """Inner join with many ``details`` rows per key, salting each hot key in proportion to its row count."""
    salt_counts = cut_lineage(
        rows.groupBy(key).agg(ceil(count("*") / rows_per_task).alias("_salts"))
    )
    salted_rows = join_summaries(rows, salt_counts, [key], "_salts")
    salted_rows = salted_rows.withColumn(
        "_salt", pmod(xxhash64(*rows.columns), "_salts")
    )
    replicated_details = details.join(salt_counts, key).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    return salted_rows.join(replicated_details, [key, "_salt"]).drop("_salts", "_salt")
