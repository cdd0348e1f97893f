"""Run user-defined stateful Python code over records, in order.

Subclass :class:`Processor`, :class:`Transformer` or :class:`ValueTransformer`. State is a dict per
*scope*, by default per partition and key. Scopes run in parallel, and the records within a scope are
processed in order. ``process`` is called once per record with the exact state, regardless of scope size.

Defining ``summarize`` and ``merge`` allows a hot scope to be split into blocks. The blocks are summarized
in parallel, the summaries are merged in order, and each block is then processed from its starting state.

The column names ``state``, ``tick``, ``first_tick``, ``block`` and ``output`` are reserved.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    lit,
    size,
    unix_millis,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from weirline.functions.times import floor_div
from weirline.plans.groups import map_sorted_groups, to_list
from weirline.plans.joins import MAX_HOT_KEYS, join_null_safe
from weirline.plans.ordering import offset_order, time_order
from weirline.plans.shapes import cut_lineage, union_optional
from weirline.records import (
    ARRIVAL_ORDER,
    EXTRA_IDENTITY_COLUMNS,
    HEADERS_TYPE,
    KEY_AND_VALUE,
    POSITION,
    get_extra_identity_columns,
)

HOT_SCOPE_ROWS = 20_000


class Processor:
    """A terminal processor that updates state and emits no records."""

    scope: Sequence[str] = ("partition_id", "record_key")
    """The columns that state is keyed by. Records in different scopes share no state."""
    inputs: Sequence[str] = (*KEY_AND_VALUE, "headers")
    """The columns that ``process`` reads from a record. No others are sent to Python."""
    state_schema: str
    """The schema of the state dict, as a DDL string."""
    in_arrival_order: bool = False
    """Process records in arrival order instead of offset order. Required if a scope spans partitions."""
    timer_ms: int | None = None
    """The interval between ``on_timer`` calls, measured in ``arrived_at`` time and aligned to the epoch."""
    summarize: Callable[[Any, dict], None] | None = None
    """Optional: apply the same state update as ``process`` for a record, with no other side effects.

    If ``process`` itself only updates state, a processor can set ``summarize = process`` to skip a pass.
    """
    merge: Callable[[dict, dict], dict] | None = None
    """Optional: combine the states computed independently for two consecutive ranges of records."""

    def open(self) -> None:
        """Set up resources. Called once per task."""

    def initial_state(self) -> dict:
        raise NotImplementedError

    def process(self, record: Any, state: dict) -> Any:
        """Process one record, updating ``state`` in place."""
        raise NotImplementedError

    def on_timer(self, fired_ms: int, state: dict) -> bool | None:
        """Update ``state``, with no other side effects, for each timer firing since the scope's first record.

        Return True to skip the remaining firings before the next record if they would not change the state.
        """

    def close(self) -> None:
        """Release resources. Called once per task, even after a failure."""


class Transformer(Processor):
    """A processor whose ``process`` returns a tuple matching ``output_schema``, or None to drop the record."""

    output_schema: str = "record_key string, record_value string"
    kept: Sequence[str] = (
        *POSITION,
        *EXTRA_IDENTITY_COLUMNS,
        "created_at",
        "arrived_at",
        "headers",
    )
    """Pass-through columns, copied to the output if they are in the input and not in ``output_schema``."""

    def emit(self, record: Any, state: dict) -> tuple | None:
        return self.process(record, state)


class ValueTransformer(Transformer):
    """A transformer whose ``process`` returns a new value, possibly None. It cannot drop or re-key a record."""

    output_schema = "record_value string"
    kept = (*Transformer.kept, "record_key")

    def emit(self, record: Any, state: dict) -> tuple:
        return (self.process(record, state),)


def append_headers(
    records: DataFrame,
    code: Callable[..., Iterable[tuple[str, bytes | None]]],
    inputs: Sequence[str] = ("headers",),
) -> DataFrame:
    """Append the (name, bytes) pairs from ``code(*inputs)`` to each record's headers, leaving the rest unchanged.

    This is stateless, so it needs no shuffle. Only the ``inputs`` columns are sent to Python.
    """
    headers_type = DataType.fromDDL(HEADERS_TYPE)
    arrow_type = to_arrow_type(headers_type)

    def build_headers(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [list(pairs) for pairs in map(code, *map(to_list, columns))], arrow_type
        )

    with_new_headers = records.withColumn(
        "_added", arrow_udf(build_headers, headers_type).asNondeterministic()(*inputs)
    )
    combined_headers = when(
        size("_added") > 0, concat(coalesce("headers", array()), "_added")
    )
    return with_new_headers.withColumn(
        "headers", coalesce(combined_headers, "headers")
    ).drop("_added")


def timer_tick(code: Processor) -> Column:
    """Return the number of timer intervals between the epoch and a record's arrival, or 0 without a timer."""
    return (
        lit(0).cast("bigint")
        if code.timer_ms is None
        else floor_div(unix_millis("arrived_at"), code.timer_ms)
    )


def run_user_code(
    records: DataFrame,
    code: Processor,
    previous_states: DataFrame | None = None,
    hot_rows: int = HOT_SCOPE_ROWS,
    materialize: Callable[[DataFrame], DataFrame] = cut_lineage,
) -> DataFrame:
    """Run ``code`` over the records. Read the result with :func:`get_outputs` and :func:`states`.

    ``previous_states`` holds the :func:`states` of previous runs; only scopes with records get a new state.
    If ``code`` supports it, the largest scopes with more than ``hot_rows`` records are split into blocks, and
    the others run unsplit. ``materialize`` persists intermediate results that are read more than once.
    """
    rows = records.withColumns(
        {
            "tick": timer_tick(code),
            "state": lit(None).cast(f"struct<{code.state_schema}>"),
        }
    )
    scope_sizes = records.groupBy(*code.scope).count()
    saved = None
    if previous_states is not None:
        scope_sizes = materialize(scope_sizes)
        saved = join_null_safe(previous_states, scope_sizes, code.scope, "left_semi")
    if code.summarize is not None and code.merge is not None:
        hot_scopes = materialize(
            scope_sizes.where(col("count") > hot_rows)
            .orderBy(desc("count"), *code.scope)
            .limit(MAX_HOT_KEYS)
        )
        if hot_scopes.count():
            return _run_hot_scopes(
                rows, saved, broadcast(hot_scopes), code, materialize
            )
    return _run_groups(union_optional(rows, saved), code, code.scope)


def get_outputs(results: DataFrame) -> DataFrame:
    """Return the records that a transformer emitted."""
    return results.where(col("state").isNull()).select("output.*")


def states(results: DataFrame, code: Processor) -> DataFrame:
    """Return each scope's ``state`` after its last record, and the timer ``tick`` of that record."""
    return results.where(col("state").isNotNull()).select(*code.scope, "state", "tick")


def advance_states_to_tick(saved: DataFrame, code: Processor, tick: int) -> DataFrame:
    """Apply pending timer firings up to ``tick`` to the saved :func:`states`, so that idle scopes catch up."""
    schema = saved.select(*code.scope, "state").schema
    fire_pending = partial(_fire_pending_timers, code, tick)
    return map_sorted_groups(
        saved,
        code.scope,
        [],
        ["state", "tick"],
        fire_pending,
        schema,
        partial(_managed_lifecycle, code),
    )


def _run_hot_scopes(
    rows: DataFrame,
    saved: DataFrame | None,
    hot_scopes: DataFrame,
    code: Processor,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run hot scopes in blocks: summarize each, merge the summaries, then process each from its starting state."""

    def split_cold_and_hot(df: DataFrame) -> list[DataFrame]:
        return [
            join_null_safe(df, hot_scopes, code.scope, how)
            for how in ("left_anti", "left_semi")
        ]

    cold_rows, hot_rows = split_cold_and_hot(rows)
    cold_saved, hot_saved = (
        (None, None) if saved is None else split_cold_and_hot(materialize(saved))
    )

    block_key = [*code.scope, "block"]
    block_rows = (
        time_order(hot_rows) if code.in_arrival_order else offset_order()
    ).with_block(hot_rows)
    summaries = _run_groups(block_rows, code, block_key, summarizing=True)
    block_states = map_sorted_groups(
        union_optional(summaries, hot_saved),
        code.scope,
        ["block"],
        ["block", "state", "first_tick", "tick"],
        partial(_propagate_block_states, code),
        summaries.select(*block_key, "state", "tick").schema,
        partial(_managed_lifecycle, code),
    )
    results = _run_groups(union_optional(cold_rows, cold_saved), code, code.scope)
    if isinstance(code, Transformer) or code.summarize != code.process:
        block_states = materialize(block_states)
        processed = _run_groups(
            union_optional(block_rows, block_states.where(col("block").isNotNull())),
            code,
            block_key,
        )
        results = union_optional(results, processed.where(col("state").isNull()))
    return union_optional(results, block_states.where(col("block").isNull())).drop(
        "block"
    )


def _run_groups(
    rows: DataFrame, code: Processor, keys: Sequence[str], summarizing: bool = False
) -> DataFrame:
    """Run one pass over each group of records. A saved state row has a null position, so it sorts first."""
    schema = rows.select(*keys, "state", col("tick").alias("first_tick"), "tick").schema
    step = code.summarize if summarizing else code.process
    kept = None
    if isinstance(code, Transformer) and not summarizing:
        output_schema = StructType.fromDDL(code.output_schema)
        step = code.emit
        kept = [
            name
            for name in code.kept
            if name in rows.columns and name not in output_schema.names
        ]
        schema = StructType([*schema]).add(
            "output", StructType([*rows.select(*kept).schema, *output_schema])
        )
    return map_sorted_groups(
        rows,
        keys,
        [
            *(ARRIVAL_ORDER if code.in_arrival_order else ["record_offset"]),
            *get_extra_identity_columns(rows.columns),
        ],
        ["state", "tick", *code.inputs, *(kept or [])],
        partial(_run_group, code, step, kept),
        schema.toNullable(),
        partial(_managed_lifecycle, code),
    )


def _run_group(
    code: Processor, step: Callable, kept: list[str] | None, key: tuple, rows: Iterable
) -> Iterator[tuple]:
    """Apply ``step`` to each record. Unless ``kept`` is None, emit those columns followed by the step's output."""
    state = code.initial_state()
    first_tick = None
    tick = None
    null_padding = (None,) * (len(key) + 3)
    for row in rows:
        if row.state is not None:
            state, tick = row.state, row.tick
            continue
        if tick is None:
            first_tick = tick = row.tick
        elif row.tick > tick:
            _fire_timers(code, state, tick, row.tick)
            tick = row.tick
        if (output := step(row, state)) is not None and kept is not None:
            yield *null_padding, (*[getattr(row, name) for name in kept], *output)
    yield (
        (*key, state, first_tick, tick)
        if kept is None
        else (*key, state, first_tick, tick, None)
    )


def _fire_timers(code: Processor, state: dict, last_tick: int, tick: int) -> None:
    for due_tick in range(last_tick + 1, tick + 1):
        if code.on_timer(due_tick * code.timer_ms, state):
            return


def _fire_pending_timers(
    code: Processor, tick: int, scope: tuple, saved: Iterable
) -> Iterator[tuple]:
    for row in saved:
        _fire_timers(code, row.state, row.tick, tick)
        yield *scope, row.state


def _propagate_block_states(
    code: Processor, scope: tuple, summaries: Iterable
) -> Iterator[tuple]:
    """Yield the starting state of each block, then the scope's final state with a null block."""
    state, tick = code.initial_state(), None
    for summary in summaries:
        if summary.block is None:
            state, tick = summary.state, summary.tick
            continue
        yield *scope, summary.block, deepcopy(state), tick
        if tick is not None:
            _fire_timers(code, state, tick, summary.first_tick)
        state = code.merge(state, summary.state)
        tick = summary.tick
    yield *scope, None, state, tick


@contextmanager
def _managed_lifecycle(code: Processor) -> Iterator[None]:
    code.open()
    try:
        yield
    finally:
        code.close()
