"""Epoch arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_millis,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_to(number: Column, step: int) -> Column:
    """Round ``number`` down, towards negative infinity, to a multiple of ``step``."""
    return number - pmod(number, lit(step))


def floor_div(number: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return call_function("div", floor_to(number, divisor), lit(divisor))


def window_start_ms(timestamp: Column | str, size_ms: int) -> Column:
    """Return the start, in epoch milliseconds, of the half-open, epoch-aligned window containing ``timestamp``."""
    return floor_to(unix_millis(timestamp), size_ms)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date as ``YYYY-MM-DD``."""
    return date_from_unix_date(
        floor_div(unix_millis(timestamp), DAY_MS).cast("int")
    ).cast("string")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return floor_div(pmod(unix_millis(timestamp), lit(DAY_MS)), HOUR_MS).cast("int")
