"""Streaming jobs that call an application for each record and route or count records by outcome."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from weirline.functions.times import MINUTE_MS
from weirline.operators.calls import FATAL, OK, RECOVERABLE, Call
from weirline.operators.payloads import with_category
from weirline.operators.routing import Routes, route
from weirline.operators.transforms import select_with_identity
from weirline.operators.windows import WINDOW_KEY, Windows
from weirline.records import KEY_AND_VALUE, POSITION
from weirline.sources.folders import Folder
from weirline.sources.journal import Commit
from weirline.sources.topics import Topics
from weirline.streaming.job import RESULTS, StreamJob
from weirline.streaming.state import create_aggregating_store


class RoutingJob(StreamJob):
    """Routes records to the success and dead-letter topics exactly once.

    The results contain the records of both topics, each with its input position, ``outcome`` and ``topic``.
    A fatal outcome raises ``StoppedAtRecord`` and leaves the whole batch uncommitted. A job restarted on the
    same folder resumes from that batch, even if its call or routes have changed.
    """

    def __init__(self, folder: Folder, call: Call, routes: Routes = Routes()):
        super().__init__(folder)
        self.call = call
        self.routes = routes

    def create_topics(self, like: DataFrame) -> None:
        """Create the output topics if missing, so consumers can subscribe. ``like`` provides the input schema."""
        self.journal.open_with(RESULTS, self._route(like.limit(0)), ["topic"])

    def process(self, records: DataFrame, commit: Commit) -> None:
        commit.append(RESULTS, self._route(records), ["topic"])

    def dead_letters(self) -> DataFrame:
        """Return the committed dead-letter records as a stream."""
        return self.journal.stream(RESULTS, topic=self.routes.dead_letter_topic)

    def _route(self, records: DataFrame) -> DataFrame:
        records = records.drop("topic")
        return route(self.call(records), self.routes).select(
            *records.columns, "outcome", "topic"
        )


class BrokerRoutingJob(StreamJob):
    """Routes records to external topics, such as a broker's, with at-least-once delivery.

    External topics cannot participate in the job's commit. Outcomes are therefore materialized for the whole
    batch first, so that a fatal outcome stops the job before any record of that batch is sent.
    """

    def __init__(
        self, folder: Folder, topics: Topics, call: Call, routes: Routes = Routes()
    ):
        super().__init__(folder)
        self.topics = topics
        self.call = call
        self.routes = routes

    def process(self, records: DataFrame, commit: Commit) -> None:
        routed_df = commit.share(route(self.call(records), self.routes))
        if routed_df.count():
            self.topics.send(routed_df)


class FailureRateJob(StreamJob):
    """Counts call outcomes per category and window. Input may arrive in any order.

    ``inputs`` lists the columns the call reads in addition to the position. The rest are pruned before the shuffle.
    """

    OUTCOMES = {f"{outcome}_count": outcome for outcome in (OK, RECOVERABLE, FATAL)}
    COUNTS = create_aggregating_store("outcome_counts", WINDOW_KEY)

    def __init__(
        self,
        folder: Folder,
        call: Call,
        windows: Windows = Windows(MINUTE_MS),
        inputs: Sequence[str] = KEY_AND_VALUE,
    ):
        super().__init__(folder)
        self.call = call
        self.windows = windows
        self.inputs = inputs

    def prepare(self, records: DataFrame) -> DataFrame:
        return select_with_identity(
            with_category(records),
            *POSITION,
            "category",
            self.windows.start(),
            *self.inputs,
        )

    def process(self, records: DataFrame, commit: Commit) -> None:
        count_exprs = (
            count_if(col("outcome") == outcome).alias(name)
            for name, outcome in self.OUTCOMES.items()
        )
        outcomes_df = self.call(records).filter(col("category").isNotNull())
        self.COUNTS.upsert(commit, outcomes_df.groupBy(*WINDOW_KEY).agg(*count_exprs))

    def results(self) -> DataFrame:
        """Return the outcome counts and failure rate per category and window."""
        failure_count = col("recoverable_count") + col("fatal_count")
        return self.COUNTS.read(self.journal).withColumn(
            "failure_rate", failure_count / (failure_count + col("ok_count"))
        )
