"""Persisted window counts that can be corrected for late-arriving records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from weirline.operators.windows import WINDOW_KEY
from weirline.sources.folders import Folder
from weirline.sources.journal import Journal
from weirline.streaming.state import create_aggregating_store


class CorrectableCounts:
    """Stores each window's ``cnt`` with the ``late_cnt`` it already includes, so that corrections are idempotent."""

    COUNTS = create_aggregating_store("counts", WINDOW_KEY, F.max)

    def __init__(self, folder: Folder):
        self.journal = Journal(folder)

    def load(self, counts: DataFrame) -> None:
        """Initialize a new table from the per-window ``cnt`` emitted by a stream."""
        self.journal.open_with(
            self.COUNTS.name,
            counts.select(*WINDOW_KEY, "cnt", lit(0).cast("bigint").alias("late_cnt")),
        )

    def correct(self, late_counts: DataFrame) -> None:
        """Upsert the windows in ``late_counts``. ``late_cnt`` must be each window's cumulative late record count."""
        on_time_counts = self.read().select(
            *WINDOW_KEY, (col("cnt") - col("late_cnt")).alias("timely")
        )
        joined_df = late_counts.select(*WINDOW_KEY, "late_cnt").join(
            on_time_counts, list(WINDOW_KEY), "left"
        )
        total = coalesce("timely", lit(0)) + col("late_cnt")
        with self.journal.commit() as commit:
            self.COUNTS.upsert(
                commit, joined_df.select(*WINDOW_KEY, total.alias("cnt"), "late_cnt")
            )

    def read(self) -> DataFrame:
        return self.COUNTS.read(self.journal)
