"""Fault injection for verifying a job's crash recovery on real data."""

from copy import copy

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from weirline.sources.journal import Commit
from weirline.streaming.job import StreamJob

_CRASH = "crash drill"


def crash_before_next_commit(job: StreamJob, records: DataFrame) -> None:
    """Simulate a process crash after the job's next batch is fully written but before it is committed."""

    def write_and_crash(batch_df: DataFrame, commit: Commit) -> None:
        job.process(batch_df, commit)
        commit.flush()
        raise RuntimeError(_CRASH)

    failing_job = copy(job)
    failing_job.process = write_and_crash
    try:
        failing_job.run(records)
    except StreamingQueryException as exc:
        if _CRASH not in str(exc):
            raise
