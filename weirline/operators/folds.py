"""Fold each group's records in arrival order with a user-defined function."""

from collections.abc import Callable, Sequence
from copy import deepcopy
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from weirline.operators.user_code import (
    HOT_SCOPE_ROWS,
    Processor,
    run_user_code,
    states,
)


@dataclass(frozen=True)
class Fold:
    """A fold that applies ``step(total, record)`` from the initial value ``start``. Records have the ``inputs`` columns.

    The optional ``combine(left_total, right_total, right_count)`` merges the totals of two consecutive
    chunks that were each folded from ``start``, which allows a skewed group to be split.
    """

    start: Any
    step: Callable[[Any, Any], Any]
    total_type: str
    inputs: Sequence[str]
    combine: Callable[[Any, Any, int], Any] | None = None


def fold_groups(
    records: DataFrame, keys: Sequence[str], fold: Fold, hot_rows: int = HOT_SCOPE_ROWS
) -> DataFrame:
    """Return each group's ``member_count`` and ``total`` without loading a whole group into memory."""
    processor = _FoldRunner(keys, fold)
    return states(
        run_user_code(records, processor, hot_rows=hot_rows), processor
    ).select(*keys, "state.*")


class _FoldRunner(Processor):
    in_arrival_order = True

    def __init__(self, keys: Sequence[str], fold: Fold):
        self.fold = fold
        self.scope = keys
        self.inputs = fold.inputs
        self.state_schema = f"member_count bigint, total {fold.total_type}"
        self.merge = self._combine if fold.combine else None

    def initial_state(self) -> dict:
        return {"member_count": 0, "total": deepcopy(self.fold.start)}

    def process(self, record: Any, state: dict) -> None:
        state["member_count"] += 1
        state["total"] = self.fold.step(state["total"], record)

    summarize = process

    def _combine(self, left: dict, right: dict) -> dict:
        total = self.fold.combine(left["total"], right["total"], right["member_count"])
        return {
            "member_count": left["member_count"] + right["member_count"],
            "total": total,
        }
