"""Suppress window updates with holds shorter than the window's lifetime, so a window emits several times.

A counted record starts a hold at its event time unless its window already has an active hold.
Once stream time is ``hold_ms`` past that start, the hold expires and the window emits its count.

Which record starts a hold depends on when the previous hold expired, so this is a fold. It does not
need to process individual records, though: while stream time is unchanged, a hold can only expire if it
is already due when it starts. Records are therefore pre-aggregated into *runs* of equal stream time.
A window has at most two runs per millisecond of its lifetime, regardless of its record count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from weirline.operators.windows import (
    WINDOW_KEY,
    Windows,
    join_stream_times,
    with_time_reached,
)
from weirline.plans.shapes import explode_range, union_optional

_RELEASES_TYPE = "array<struct<first_cnt: bigint, last_cnt: bigint, due_ms: bigint>>"


def resolve_holds(
    changes: DataFrame,
    stream_times: DataFrame,
    windows: Windows,
    hold_ms: int,
    previous_state: DataFrame | None = None,
) -> DataFrame:
    """Return one row per window with its ``cnt``, its ``releases``, and the ``due_ms`` of any active hold.

    ``changes`` comes from ``count_changes``; ``previous_state`` contains ``cnt`` and ``due_ms`` per window.
    """
    unexpired_hold = when(
        col("created_ms") + hold_ms > col("stream_time_ms"),
        struct("cnt", (col("created_ms") + hold_ms).alias("due_ms")),
    )
    runs = changes.groupBy(*WINDOW_KEY, "prior_time_ms", "stream_time_ms").agg(
        F.min("cnt").alias("first_cnt"),
        F.max("cnt").alias("last_cnt"),
        F.min(unexpired_hold).alias("hold"),
    )
    run = struct("first_cnt", "last_cnt", "prior_time_ms", "stream_time_ms", "hold")
    per_window = (
        union_optional(
            runs.withColumns(
                {"cnt": col("last_cnt"), "due_ms": lit(None).cast("bigint"), "run": run}
            ),
            previous_state,
        )
        .groupBy(*WINDOW_KEY)
        .agg(
            F.max("cnt").alias("cnt"),
            F.max("due_ms").alias("due_ms"),
            collect_list("run").alias("runs"),
        )
    )
    final_state = aggregate(
        sort_array("runs"),
        _make_state(col("due_ms"), array().cast(_RELEASES_TYPE)),
        lambda state, run: _apply_run(
            _release_if_due(state, run["prior_time_ms"], run["first_cnt"] - 1), run
        ),
        lambda state: _release_if_due(state, col("stream_time_ms"), col("cnt")),
    )
    resolved_holds = join_stream_times(per_window, stream_times, windows).withColumn(
        "settled", final_state
    )
    return resolved_holds.select(*WINDOW_KEY, "cnt", "stream_time_ms", "settled.*")


def get_emitted_counts(
    resolved_holds: DataFrame, timed_records: DataFrame, windows: Windows
) -> DataFrame:
    """Return one row per emitted count, with the stream time that triggered it."""
    releases = resolved_holds.select(*WINDOW_KEY, inline("releases"))
    timed_releases = with_time_reached(
        releases, timed_records, windows, col("due_ms"), "stream_time_ms"
    )
    counts = explode_range(timed_releases, "first_cnt", "last_cnt", "cnt")
    return counts.select(*WINDOW_KEY, "cnt", windows.end(), "stream_time_ms")


def _make_state(due_ms: Column, releases: Column) -> Column:
    return struct(due_ms.cast("bigint").alias("due_ms"), releases.alias("releases"))


def _append_release(
    state: Column, first_cnt: Column, last_cnt: Column, due_ms: Column
) -> Column:
    """Return the state's releases plus a new one that emits every count from ``first_cnt`` to ``last_cnt``."""
    release = struct(
        first_cnt.alias("first_cnt"), last_cnt.alias("last_cnt"), due_ms.alias("due_ms")
    )
    return array_append(state["releases"], release)


def _release_if_due(state: Column, stream_time_ms: Column, cnt: Column) -> Column:
    released_state = _make_state(
        lit(None), _append_release(state, cnt, cnt, state["due_ms"])
    )
    return when(state["due_ms"] <= stream_time_ms, released_state).otherwise(state)


def _apply_run(state: Column, run: Column) -> Column:
    """Advance the state by one run. With no active hold, emit a count for each record before the first unexpired hold."""
    last_immediate_cnt = coalesce(run["hold"]["cnt"] - 1, run["last_cnt"])
    immediate_releases = _append_release(
        state, run["first_cnt"], last_immediate_cnt, run["stream_time_ms"]
    )
    releases = when(
        run["first_cnt"] <= last_immediate_cnt, immediate_releases
    ).otherwise(state["releases"])
    return when(
        state["due_ms"].isNull(), _make_state(run["hold"]["due_ms"], releases)
    ).otherwise(_release_if_due(state, run["stream_time_ms"], run["last_cnt"]))
