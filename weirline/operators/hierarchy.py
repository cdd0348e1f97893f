"""Resolve the exception class hierarchy to determine which exceptions a base class catches."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    sort_array,
    struct,
    when,
)

from weirline.plans.shapes import cut_lineage

SMALL_HIERARCHY_THRESHOLD = 1_000


def ancestors(classes: DataFrame, small: int = SMALL_HIERARCHY_THRESHOLD) -> DataFrame:
    """Return every (``error_class``, ``ancestor``) pair reachable through parent links, excluding self-pairs.

    A hierarchy of at most ``small`` classes is traversed on the driver, so Spark knows the result's size and
    can broadcast it. Larger ones use iterative self-joins. Cycles and unlisted parents are supported.
    """
    edges = classes.select(
        col("class_name").alias("error_class"), col("parent_name").alias("ancestor")
    ).dropna()
    collected_edges = edges.limit(small + 1).collect()
    if len(collected_edges) > small:
        return _transitive_closure(edges)
    parents = dict(collected_edges)
    pairs = [
        (name, ancestor)
        for name in parents
        for ancestor in _iter_ancestors(name, parents)
    ]
    return _create_local_df(classes.sparkSession, edges.columns, pairs)


def find_caught_classes(classes: DataFrame, bases: Sequence[str]) -> DataFrame:
    """Return each distinct ``error_class`` that is one of ``bases`` or a subclass of one."""
    descendants = (
        ancestors(classes)
        .filter(col("ancestor").isin(list(bases)))
        .select("error_class")
    )
    return descendants.union(
        _create_local_df(classes.sparkSession, ["error_class"], [(b,) for b in bases])
    ).distinct()


def count_failures_by_ancestor(failures: DataFrame, classes: DataFrame) -> DataFrame:
    """Count each class's direct failures, its failures including subclasses, and the distinct records affected."""
    per_record = (
        failures.groupBy("partition_id", "record_offset", "error_class")
        .agg(count_distinct("attempt").alias("failures"))
        .groupBy("partition_id", "record_offset")
        .agg(
            sort_array(collect_list(struct("error_class", "failures"))).alias("history")
        )
    )
    # Pre-aggregate records with the same failure history before exploding classes to their ancestors.
    histories = (
        per_record.groupBy("history")
        .agg(count("*").alias("records"))
        .select("*", inline("history"))
    )
    class_ancestors = (
        ancestors(classes)
        .groupBy("error_class")
        .agg(collect_list("ancestor").alias("ancestors"))
    )
    self_and_ancestors = array_append(
        coalesce("ancestors", array()), col("error_class")
    )
    direct_failures = when(
        col("class_name") == col("error_class"), col("failures")
    ).otherwise(0)
    return (
        histories.join(class_ancestors, "error_class", "left")
        .withColumn("class_name", explode(self_and_ancestors))
        .groupBy("class_name", "history", "records")
        .agg(F.sum(direct_failures).alias("direct"), F.sum("failures").alias("caught"))
        .groupBy("class_name")
        .agg(
            F.sum(col("direct") * col("records")).alias("direct_count"),
            F.sum(col("caught") * col("records")).alias("caught_count"),
            F.sum("records").alias("record_count"),
        )
    )


def _iter_ancestors(name: str, parents: Mapping[str, str]) -> Iterator[str]:
    visited = {name}
    while (name := parents.get(name)) is not None and name not in visited:
        visited.add(name)
        yield name


def _transitive_closure(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure with repeated self-joins, doubling the path length covered on each iteration."""
    pairs, pair_count = edges, edges.count()
    while True:
        next_hops = pairs.toDF("ancestor", "further")
        pairs = cut_lineage(
            pairs.union(
                pairs.join(next_hops, "ancestor").select("error_class", "further")
            ).distinct()
        )
        if pair_count == (pair_count := pairs.count()):
            return pairs.filter(col("error_class") != col("ancestor"))


def _create_local_df(
    spark: SparkSession, column_names: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    columns = {
        name: pa.array([row[i] for row in rows], pa.string())
        for i, name in enumerate(column_names)
    }
    return spark.createDataFrame(pa.table(columns))
