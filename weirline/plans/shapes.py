"""Small DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, least, lit, sequence

from weirline.session import ensure_checkpoint_root, get_shuffle_partitions

RANGE_CHUNK = 65_536


def with_column_computed_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that uses it, but does not inline generator output.
    """
    return rows.withColumn(name, explode(array(expr)))


def union_optional(rows: DataFrame, other: DataFrame | None) -> DataFrame:
    """Union ``rows`` by name with ``other``, if provided. Missing columns are filled with nulls."""
    return rows if other is None else rows.unionByName(other, allowMissingColumns=True)


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared checkpoint directory so that it survives executor loss."""
    ensure_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def explode_range(rows: DataFrame, first: str, last: str, name: str) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last``, inclusive. Large ranges are split across tasks."""
    chunks_df = rows.withColumn(
        "_chunk", explode(sequence(first, last, lit(RANGE_CHUNK).cast("bigint")))
    )
    chunk_end = least(col("_chunk") + (RANGE_CHUNK - 1), col(last))
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(rows.sparkSession), *chunks_df.columns
    )
    return repartitioned_df.withColumn(
        name, explode(sequence("_chunk", chunk_end))
    ).drop("_chunk", first, last)
