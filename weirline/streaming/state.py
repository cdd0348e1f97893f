"""Keyed state stored as a changelog table, so each batch writes and shuffles only the keys it affects."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.plans.joins import likely_matches
from weirline.sources.journal import Commit, Journal


@dataclass(frozen=True)
class StateStore:
    """A merge-on-read state table. ``merge`` reduces any mix of existing rows and changes to one row per key.

    Once the changelog spans ``compact_after`` commits, it is compacted by replacing it with the merged result.
    """

    name: str
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    compact_after: int = 16

    def read(self, journal: Journal) -> DataFrame:
        return self.merge(journal.read(self.name))

    def lookup(self, journal: Journal, keys_df: DataFrame) -> DataFrame | None:
        """Return rows for the keys in ``keys_df``, possibly with false positives, or None if nothing was ever stored."""
        changes_df = journal.find(self.name)
        return (
            None
            if changes_df is None
            else self.merge(likely_matches(changes_df, keys_df, self.keys))
        )

    def upsert(self, commit: Commit, changes_df: DataFrame) -> None:
        if len(commit.journal.commits_of(self.name)) >= self.compact_after:
            commit.replace(
                self.name,
                self.merge(changes_df.unionByName(commit.journal.read(self.name))),
            )
        elif self.name in commit.tables:
            commit.append(self.name, changes_df)
        else:
            commit.replace(self.name, changes_df)


def create_aggregating_store(
    name: str, keys: Sequence[str], agg_func: Callable = F.sum
) -> StateStore:
    """Create a store that merges rows by applying ``agg_func`` to every non-key column."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(
                agg_func(column).alias(column)
                for column in df.columns
                if column not in keys
            )
        )

    return StateStore(name, keys, merge)
