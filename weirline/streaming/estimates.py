"""Streaming jobs that approximate distinct counts with sketches instead of storing every key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_sketch_estimate, hll_union_agg

from weirline.functions.times import MINUTE_MS
from weirline.operators.payloads import select_categorized
from weirline.operators.sketches import key_sketch
from weirline.operators.windows import WINDOW_KEY, Windows
from weirline.sources.folders import Folder
from weirline.sources.journal import Commit
from weirline.streaming.job import StreamJob
from weirline.streaming.state import create_aggregating_store


class AffectedKeysJob(StreamJob):
    """Estimates distinct keys per category and window. HLL sketches are insensitive to duplicates and input order."""

    drops_copies = False
    SKETCHES = create_aggregating_store("sketches", WINDOW_KEY, hll_union_agg)

    def __init__(self, folder: Folder, windows: Windows = Windows(MINUTE_MS)):
        super().__init__(folder)
        self.windows = windows

    def prepare(self, records: DataFrame) -> DataFrame:
        return select_categorized(records, "created_at", "record_key")

    def process(self, records: DataFrame, commit: Commit) -> None:
        self.SKETCHES.upsert(
            commit,
            records.groupBy("category", self.windows.start()).agg(
                key_sketch().alias("keys")
            ),
        )

    def results(self) -> DataFrame:
        estimate = hll_sketch_estimate("keys").alias("estimated_keys")
        return self.SKETCHES.read(self.journal).select(*WINDOW_KEY, estimate)
