"""Fail a job on a specific record, and distinguish these intentional stops from unexpected errors."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql.functions import format_string, raise_error

_STOP_FORMAT = "stopped at partition %d, offset %d: <%s>"
_STOP_PATTERN = re.compile(
    r"stopped at partition (-?\d+), offset (-?\d+): <(.*?)>", re.DOTALL
)


class StoppedAtRecord(RuntimeError):
    """Raised when a record forces a job to stop. Nothing from that record's batch is committed."""

    def __init__(self, partition_id: int, record_offset: int, reason: str):
        super().__init__(_STOP_FORMAT % (partition_id, record_offset, reason))
        self.partition_id = partition_id
        self.record_offset = record_offset
        self.reason = reason


def raise_at_record(reason: Column) -> Column:
    """Return an expression that fails the write when evaluated, reporting the row's partition and offset."""
    return raise_error(
        format_string(_STOP_FORMAT, "partition_id", "record_offset", reason)
    )


@contextmanager
def reporting_stops() -> Iterator[None]:
    """Re-raise Spark errors caused by :func:`raise_at_record` as :class:`StoppedAtRecord`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as exc:
        match = _STOP_PATTERN.search(str(exc))
        if match is None:
            raise
        raise StoppedAtRecord(int(match[1]), int(match[2]), match[3]) from exc
