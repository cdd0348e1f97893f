"""Fallible calls per record, and their outcomes.

A *call* is a function from records to the same records with four more columns: ``outcome``
(``ok``, ``recoverable`` or ``fatal``), ``result_value``, ``error_class`` and ``error_message``.
The routing and recovery jobs take any call: live Python code, or a ``CallLog`` of past calls.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from weirline.plans.groups import to_list
from weirline.plans.shapes import cut_lineage, union_optional
from weirline.records import KEY_AND_VALUE

Call = Callable[[DataFrame], DataFrame]

OK = "ok"
RECOVERABLE = "recoverable"
FATAL = "fatal"
OUTCOME_COLUMNS = ("outcome", "result_value", "error_class", "error_message")


class UnfitResult(Exception):
    """A call returned something that is not of its declared type."""


def try_map_records(
    records: DataFrame,
    function: Callable,
    result_type: str = "string",
    inputs: Sequence[str] = KEY_AND_VALUE,
    expected: Sequence[type[Exception]] = (),
) -> DataFrame:
    """Call ``function(*inputs)`` once per record and keep the record beside what happened.

    Adds ``ok``, ``result``, ``error_class``, ``error_message``, ``error_bases``, the names of all classes that
    the exception is an instance of, and ``error_expected``, whether one of those is among ``expected``. A result
    that does not fit ``result_type`` fails its own record with :class:`UnfitResult`. A task that is retried calls
    again, so a function with side effects should take the position among its inputs as an idempotency key.
    """
    attempt_type = StructType.fromDDL(
        f"ok boolean, result {result_type}, error_class string, error_message string, "
        "error_bases array<string>, error_expected boolean"
    )
    arrow_type, expected = to_arrow_type(attempt_type), tuple(expected)

    def failure(error: Exception) -> tuple:
        bases = [base.__name__ for base in type(error).__mro__]
        message = str(error).encode(errors="backslashreplace").decode()
        return False, None, bases[0], message, bases, isinstance(error, expected)

    def attempt(*arguments) -> tuple:
        try:
            return True, function(*arguments), None, None, None, None
        except Exception as error:
            return failure(error)

    def converted(attempts: list[tuple]) -> pa.Array:
        try:
            return pa.array(attempts, arrow_type)
        except (pa.ArrowException, TypeError, ValueError, OverflowError) as error:
            if len(attempts) == 1:
                return pa.array([failure(UnfitResult(str(error)))], arrow_type)
            middle = len(attempts) // 2
            return pa.concat_arrays(
                [converted(attempts[:middle]), converted(attempts[middle:])]
            )

    def attempt_all(*columns: pa.Array) -> pa.Array:
        return converted(list(map(attempt, *map(to_list, columns))))

    # Catalyst may repeat a deterministic UDF in every filter that uses its result.
    attempts = arrow_udf(attempt_all, attempt_type).asNondeterministic()
    return records.withColumn("_attempt", attempts(*inputs)).select(
        *records.columns, "_attempt.*"
    )


def make_python_call(
    function: Callable,
    recoverable: Sequence[type[Exception]],
    inputs: Sequence[str] = KEY_AND_VALUE,
) -> Call:
    """A call that runs ``function(*inputs)``. Exceptions outside ``recoverable`` and its subclasses are fatal."""

    def call(records: DataFrame) -> DataFrame:
        outcome = (
            when(col("ok"), OK)
            .when(col("error_expected"), RECOVERABLE)
            .otherwise(FATAL)
        )
        tried = try_map_records(records, function, "string", inputs, recoverable)
        named = tried.withColumns({"outcome": outcome, "result_value": col("result")})
        return named.select(*records.columns, *OUTCOME_COLUMNS)

    return call


def retry_on_outcome(call: Call, outcome: str) -> Call:
    """A call that repeats ``call`` for as long as a record gets ``outcome``, and counts its ``calls``.

    ``call`` finds the number of the current call in ``calls``. Every pass is checkpointed,
    so that losing an executor does not repeat the passes before it.
    """

    def repeat(records: DataFrame) -> DataFrame:
        waiting = records.withColumn("calls", lit(1))
        settled = None
        while settled is None or not waiting.isEmpty():
            called = cut_lineage(call(waiting))
            settled = union_optional(called.where(col("outcome") != outcome), settled)
            again = called.where(col("outcome") == outcome)
            waiting = again.select(*records.columns, (col("calls") + 1).alias("calls"))
        return settled

    return repeat
