"""Streaming jobs that quarantine malformed records in the same commit as the results of valid ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from weirline.operators.payloads import digested, with_category
from weirline.sources.folders import Folder
from weirline.sources.journal import Commit
from weirline.stops import raise_at_record
from weirline.streaming.job import StreamJob


class QuarantiningJob(StreamJob):
    """Base class for jobs that parse payloads. Malformed records are quarantined or, if ``strict``, fail the job."""

    derived = ("malformed", "category")
    """Columns derived from the payload, which are excluded from the quarantine table."""

    def __init__(self, folder: Folder, *, strict: bool = False):
        super().__init__(folder)
        self.strict = strict

    def enrich(self, records: DataFrame) -> DataFrame:
        """Parse each record's category. Overrides must also return a boolean ``malformed`` column."""
        return with_category(records)

    def process(self, records: DataFrame, commit: Commit) -> None:
        malformed_df = records.filter("malformed").drop(*self.derived)
        if self.strict:
            malformed_df = malformed_df.withColumn(
                "record_value", raise_at_record(lit("malformed record")).cast("string")
            )
        commit.append("quarantine", malformed_df)
        self.process_checked(records, commit)

    def process_checked(self, records: DataFrame, commit: Commit) -> None:
        """Process a batch after validation. Malformed records are included because they also advance arrival time."""
        raise NotImplementedError

    def quarantine(self) -> DataFrame:
        """Return the quarantined records with their positions and raw values."""
        return self.journal.read("quarantine")


class CategoryJob(QuarantiningJob):
    """Base class for jobs that need only categories and timestamps. Valid payloads are dropped before the shuffle."""

    def prepare(self, records: DataFrame) -> DataFrame:
        return digested(records).withColumnRenamed("malformed_value", "record_value")

    def enrich(self, records: DataFrame) -> DataFrame:
        return records
