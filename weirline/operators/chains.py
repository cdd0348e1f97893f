"""Trace dead-letter records back through their failed replays to the root of each replay chain.

A record's *trace* holds its earliest known ancestor, the number of links to that ancestor,
the ancestor's own prior offset, and whether the trace is fully resolved.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import StructType

from weirline.plans.groups import map_sorted_groups
from weirline.plans.joins import join_summaries
from weirline.plans.ordering import offset_order
from weirline.plans.shapes import cut_lineage
from weirline.records import POSITION

_TRACE_TYPE = "struct<root_offset: bigint, replay_depth: int, prior_offset: bigint, complete: boolean>"
_LINK_KEY = ["partition_id", "link"]


def trace_chains(letters: DataFrame) -> DataFrame:
    """Return each dead letter's ``root_offset``, ``replay_depth``, ``chain_size`` and ``broken`` chain flag.

    Links only point to earlier offsets, so a single pass resolves all links within an offset block.
    Only cross-block links are resolved iteratively.
    """
    traces = cut_lineage(
        map_sorted_groups(
            offset_order().with_block(
                letters.select(*POSITION, "prior_offset").distinct()
            ),
            ["partition_id", "block"],
            ["record_offset"],
            ["record_offset", "prior_offset"],
            _trace_block,
            StructType.fromDDL(
                f"partition_id bigint, record_offset bigint, trace {_TRACE_TYPE}"
            ),
        )
    )
    unresolved = _with_unresolved_link(traces).dropna(subset="link")
    if not unresolved.isEmpty():
        links = _resolve_links(unresolved.groupBy(*_LINK_KEY).count(), traces)
        resolved = join_summaries(
            unresolved, links.withColumnRenamed("trace", "onward"), _LINK_KEY, "count"
        )
        traces = cut_lineage(
            traces.filter("trace.complete").union(
                resolved.select(*POSITION, _extend_trace())
            )
        )

    flat_traces = traces.select(*POSITION, "trace.*")
    chain_sizes = flat_traces.groupBy("partition_id", "root_offset").agg(
        count("*").alias("chain_size")
    )
    return join_summaries(
        flat_traces, chain_sizes, ["partition_id", "root_offset"], "chain_size"
    ).select(
        *POSITION,
        "root_offset",
        "replay_depth",
        "chain_size",
        col("prior_offset").isNotNull().alias("broken"),
    )


def _trace_block(_block: tuple, letters: Iterable) -> Iterator[tuple]:
    traces = {}
    for record in letters:
        offset = record.record_offset
        prior_offset = record.prior_offset
        if prior_offset in traces:
            root_offset, depth, root_prior_offset, is_complete = traces[prior_offset]
            traces[offset] = root_offset, depth + 1, root_prior_offset, is_complete
        else:
            # The parent can be in another block only if its offset precedes every record in this block.
            traces[offset] = (
                offset,
                0,
                prior_offset,
                prior_offset is None or prior_offset >= next(iter(traces), offset),
            )
        yield record.partition_id, offset, traces[offset]


def _resolve_links(links: DataFrame, traces: DataFrame) -> DataFrame:
    """Add the complete trace of the record each link references, or null if that record is missing.

    Uses pointer jumping: each iteration doubles the number of blocks that a trace spans.
    """
    links = cut_lineage(
        links.join(traces.withColumnRenamed("record_offset", "link"), _LINK_KEY, "left")
    )
    is_incomplete = col("trace.complete").eqNullSafe(False)
    while not links.filter(is_incomplete).isEmpty():
        ancestor_traces = links.select(*_LINK_KEY, col("trace").alias("onward"))
        joined = _with_unresolved_link(
            links.filter(is_incomplete).withColumnRenamed("link", "own")
        ).join(ancestor_traces, _LINK_KEY)
        extended = joined.select(
            "partition_id", col("own").alias("link"), "count", _extend_trace()
        )
        links = cut_lineage(
            links.filter(~is_incomplete).unionByName(extended).hint("rebalance")
        )
    return links


def _with_unresolved_link(traces: DataFrame) -> DataFrame:
    return traces.withColumn(
        "link", when(~col("trace.complete"), col("trace.prior_offset"))
    )


def _extend_trace() -> Column:
    """Extend ``trace`` with its linked ancestor's trace (``onward``), or mark it complete if there is none."""
    trace = col("trace")
    ancestor_trace = col("onward")
    extended = ancestor_trace.withField(
        "replay_depth", trace["replay_depth"] + 1 + ancestor_trace["replay_depth"]
    )
    return coalesce(extended, trace.withField("complete", lit(True))).alias("trace")
