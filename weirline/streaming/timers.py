"""Streaming jobs driven by arrival-time timers. Input must be delivered in arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_millis

from weirline.functions.times import MINUTE_MS, SECOND_MS, window_start_ms
from weirline.operators.alerts import find_arrivals_before_gaps
from weirline.plans.shapes import union_optional
from weirline.sources.folders import Folder
from weirline.sources.journal import Commit
from weirline.streaming.job import RESULTS
from weirline.streaming.quarantine import CategoryJob

TICKET_PERIOD_MS = 5 * SECOND_MS


class TicketJob(CategoryJob):
    """Emits a ticket with each category's record count whenever arrival time reaches a multiple of ``period_ms``."""

    def __init__(
        self, folder: Folder, period_ms: int = TICKET_PERIOD_MS, *, strict: bool = False
    ):
        super().__init__(folder, strict=strict)
        self.period_ms = period_ms

    def process_checked(self, records: DataFrame, commit: Commit) -> None:
        window_end_ms = (
            window_start_ms("arrived_at", self.period_ms) + self.period_ms
        ).alias("fired_ms")
        arrivals_df = records.filter(col("category").isNotNull()).select(
            "category", window_end_ms, lit(1).alias("cnt")
        )
        counts = union_optional(arrivals_df, self.journal.find("pending")).groupBy(
            "category", "fired_ms"
        )
        counts = commit.share(counts.agg(F.sum("cnt").alias("cnt")))
        is_due = col("fired_ms") <= _max_arrival_time(records)
        commit.append(RESULTS, counts.filter(is_due))
        commit.replace("pending", counts.filter(~is_due.eqNullSafe(True)))


class SilenceJob(CategoryJob):
    """Emits one alert when arrival time advances more than ``silence_ms`` past a category's last record."""

    def __init__(
        self, folder: Folder, silence_ms: int = MINUTE_MS, *, strict: bool = False
    ):
        super().__init__(folder, strict=strict)
        self.silence_ms = silence_ms

    def process_checked(self, records: DataFrame, commit: Commit) -> None:
        categorized_df = records.filter(col("category").isNotNull())
        last_seen_df = commit.share(
            find_arrivals_before_gaps(
                categorized_df, self.silence_ms, self.journal.find("watched")
            )
        )
        deadline = col("last_seen_ms") + self.silence_ms
        is_overdue = deadline < _max_arrival_time(records)
        commit.append(
            RESULTS, last_seen_df.filter(is_overdue).withColumn("alert_ms", deadline)
        )
        commit.replace("watched", last_seen_df.filter(~is_overdue.eqNullSafe(True)))


def _max_arrival_time(records: DataFrame) -> Column:
    """Return the batch's latest arrival time in epoch milliseconds. Null for an empty batch, so no timers fire."""
    return lit(records.agg(unix_millis(F.max("arrived_at"))).first()[0]).cast("bigint")
