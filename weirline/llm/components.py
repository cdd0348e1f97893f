"""Join-based connected components, adapted from the star operations of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from weirline.llm.corpus import with_summaries
from weirline.plans.shapes import cut_lineage


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges (``left``, ``right``), map each ``node`` to the smallest node in its component (``root``).

    Roots themselves are omitted. Edges point from larger to smaller nodes. Each iteration reattaches a node's other
    parents to its smallest parent and applies pointer jumping, until only stars remain. No component is ever
    collected in one place, and the edges of high-degree nodes stay distributed across tasks.
    """
    directed = pairs.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("parent")
    )
    edges = cut_lineage(directed.filter(col("node") != col("parent")).distinct())
    while True:
        endpoints = edges.select("node", "parent").union(
            edges.select("parent", lit(None))
        )
        nodes = cut_lineage(
            endpoints.groupBy("node").agg(
                F.min("parent").alias("lowest"), count("*").alias("degree")
            )
        )
        needs_reparenting = col("parent") != col("lowest")
        reparented = with_summaries(edges, nodes, ["node"], "degree").select(
            when(needs_reparenting, col("parent")).otherwise(col("node")).alias("node"),
            col("lowest").alias("parent"),
            needs_reparenting.alias("moved"),
        )
        edges = cut_lineage(
            with_summaries(
                reparented,
                nodes.toDF("parent", "grandparent", "degree"),
                ["parent"],
                "degree",
            )
            .groupBy("node", coalesce("grandparent", "parent").alias("parent"))
            .agg(bool_or(col("moved") | col("grandparent").isNotNull()).alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.select("node", col("parent").alias("root"))
