"""Streaming job that runs user-defined stateful processors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, max_by, struct

from weirline.operators import user_code
from weirline.operators.user_code import HOT_SCOPE_ROWS, Processor, Transformer
from weirline.sources.folders import Folder
from weirline.sources.journal import Commit
from weirline.streaming.job import RESULTS, StreamJob
from weirline.streaming.state import StateStore


class UserCodeJob(StreamJob):
    """Runs ``processor`` over a stream and persists its state. Input must arrive in the processor's sort order.

    Only a ``Transformer`` produces results.
    """

    def __init__(
        self, folder: Folder, processor: Processor, hot_rows: int = HOT_SCOPE_ROWS
    ):
        super().__init__(folder)
        self.code = processor
        self.hot_rows = hot_rows
        self.store = StateStore("states", processor.scope, self._newest_states)

    def process(self, records: DataFrame, commit: Commit) -> None:
        previous_states_df = self.store.lookup(self.journal, records)
        results_df = user_code.run_user_code(
            records, self.code, previous_states_df, self.hot_rows, commit.share
        )
        if isinstance(self.code, Transformer):
            results_df = commit.share(results_df)
            commit.append(RESULTS, user_code.get_outputs(results_df))
            # Flush first: concurrent writes could each compute the same uncached block and run the user code twice.
            commit.flush()
        self.store.upsert(
            commit,
            user_code.states(results_df, self.code).withColumn(
                "revision", lit(commit.number)
            ),
        )
        if self.code.timer_ms is not None:
            latest_tick = greatest(
                F.max(user_code.timer_tick(self.code)), lit(commit.marks.get("tick"))
            )
            commit.marks["tick"] = records.agg(latest_tick).first()[0]

    def states(self) -> DataFrame:
        """Return each scope's state, one column per field, after firing timers due by the latest arrival in any scope."""
        states_df = self.store.read(self.journal)
        if (tick := self.journal.marks().get("tick")) is not None:
            states_df = user_code.advance_states_to_tick(states_df, self.code, tick)
        return states_df.select(*self.code.scope, "state.*")

    def _newest_states(self, states_df: DataFrame) -> DataFrame:
        latest_state = max_by(struct("state", "tick", "revision"), "revision").alias(
            "newest"
        )
        return (
            states_df.groupBy(*self.code.scope)
            .agg(latest_state)
            .select(*self.code.scope, "newest.*")
        )
