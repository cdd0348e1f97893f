"""Running aggregates that are computed in parallel, even within a single scope (grouping key).

The sort order is split into blocks, and each block is first aggregated map-side. A prefix scan over
the block totals gives each block's carry-in value, which is prepended to the block as one extra
row. For any scope, a window partition holds at most one block, or one total per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit

from weirline.plans.joins import broadcast_if_small, join_null_safe
from weirline.plans.ordering import Ordering
from weirline.plans.shapes import union_optional

# Output column -> (aggregate function, input expression). The function must be re-aggregatable (F.sum, F.min, F.max).
Aggregates = Mapping[str, tuple[Callable[[str], Column], Column]]


def with_running_aggregates(
    df: DataFrame,
    scope: Sequence[str],
    order: Ordering,
    aggregates: Aggregates,
    *,
    exclusive: bool = False,
    start: DataFrame | None = None,
    finals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates within each scope, up to the current row.

    ``exclusive`` excludes the current row. ``start`` has the scope and aggregate columns,
    and provides initial values, such as the state from the previous micro-batch.
    ``finals`` maps additional column names to aggregates; each column holds its aggregate's final value for the scope.
    """
    blocked_df = order.with_block(_with_aggregate_inputs(df, aggregates), "_block")
    carry_in_df = _aggregate_prior_blocks(
        blocked_df, scope, order, aggregates, start, finals
    )
    return _scan_within_blocks(
        blocked_df,
        carry_in_df,
        scope,
        order,
        aggregates,
        exclusive,
        passed_on=list(finals or ()),
    )


def with_row_numbers(
    df: DataFrame,
    scope: Sequence[str],
    order: Ordering,
    name: str,
    start: DataFrame | None = None,
    last: str | None = None,
) -> DataFrame:
    """Add row numbers per scope, starting at 1 or continuing from column ``name`` in ``start``.

    ``last`` names an optional column for the scope's highest row number.
    """
    count_agg = {name: (F.sum, lit(1).cast("bigint"))}
    return with_running_aggregates(
        df, scope, order, count_agg, start=start, finals=last and {last: name}
    )


def with_aggregates_as_of(
    probes: DataFrame,
    df: DataFrame,
    scope: Sequence[str],
    order: Ordering,
    aggregates: Aggregates,
) -> DataFrame:
    """Add to each probe row the aggregates of ``df`` in its scope as of its sort keys, including ties.

    This implements an as-of join as a union and sort rather than by pairing rows. Only blocks
    that contain a probe are sorted; all other blocks contribute just their totals.
    """
    inputs_df = _with_aggregate_inputs(df, aggregates).select(
        *scope, *order.keys, *aggregates, lit(False).alias("_probe")
    )
    blocked_df = order.with_block(
        union_optional(probes.withColumn("_probe", lit(True)), inputs_df), "_block"
    )
    join_keys = [*scope, "_block"]
    probe_blocks = broadcast_if_small(
        order.with_block(probes, "_block").select(*join_keys).distinct()
    )
    carry_in_df = _aggregate_prior_blocks(blocked_df, scope, order, aggregates)
    pruned_df = join_null_safe(blocked_df, probe_blocks, join_keys, "left_semi")
    scanned_df = _scan_within_blocks(
        pruned_df, carry_in_df, scope, order, aggregates, last_keys=["_probe"]
    )
    return scanned_df.filter("_probe").select(*probes.columns, *aggregates)


def _with_aggregate_inputs(df: DataFrame, aggregates: Aggregates) -> DataFrame:
    return df.withColumns({name: expr for name, (_, expr) in aggregates.items()})


def _accumulate(
    df: DataFrame, aggregates: Aggregates, window: WindowSpec, exclusive: bool
) -> DataFrame:
    running_window = window.rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else 0
    )
    return df.withColumns(
        {
            name: agg_fn(name).over(running_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )


def _aggregate_prior_blocks(
    blocked_df: DataFrame,
    scope: Sequence[str],
    order: Ordering,
    aggregates: Aggregates,
    start: DataFrame | None = None,
    finals: Mapping[str, str] | None = None,
) -> DataFrame:
    """For each block, aggregate all preceding blocks. A ``start`` row has a null block, so it sorts first."""
    totals_df = blocked_df.groupBy(*scope, "_block").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
    )
    if start is not None:
        totals_df = union_optional(totals_df, start.select(*scope, *aggregates))
    scope_window = Window.partitionBy(*scope)
    final_columns = {
        alias: aggregates[name][0](name).over(scope_window)
        for alias, name in (finals or {}).items()
    }
    carry_in_df = _accumulate(
        totals_df.withColumns(final_columns),
        aggregates,
        scope_window.orderBy(*order.directed("_block")),
        True,
    )
    return carry_in_df.filter(col("_block").isNotNull()).dropna(
        how="all", subset=[*aggregates, *final_columns]
    )


def _scan_within_blocks(
    blocked_df: DataFrame,
    carry_in_df: DataFrame,
    scope: Sequence[str],
    order: Ordering,
    aggregates: Aggregates,
    exclusive: bool = False,
    last_keys: Sequence[str] = (),
    passed_on: Sequence[str] = (),
) -> DataFrame:
    df = union_optional(
        blocked_df.withColumn("_own", lit(True)),
        carry_in_df.withColumn("_own", lit(False)),
    )
    window = Window.partitionBy(*scope, "_block").orderBy(
        "_own", *order.directed(*order.keys), *last_keys
    )
    propagated_columns = {
        name: first(name).over(window.rowsBetween(Window.unboundedPreceding, 0))
        for name in passed_on
    }
    scanned_df = _accumulate(df, aggregates, window, exclusive).withColumns(
        propagated_columns
    )
    return scanned_df.filter("_own").drop("_block", "_own")
