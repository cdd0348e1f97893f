"""Atomic commits across multiple Parquet tables.

Spark's file sink commits one table at a time, but a job's outputs, quarantine and state must be
committed together. A journal writes them to a hidden staging directory and then renames it::

    <folder>/commit=000000007/table=counts/    data written by commit 7, per table
    <folder>/commit=000000007/_commit.json     table schemas and job metadata (marks)

Nothing is overwritten, so a crash at any point leaves the last commit intact. Like Spark's
own checkpoints, this requires a file system with atomic renames.
"""

import json
from collections import deque
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from weirline.sources.folders import Folder, OwnFolder

# Number of additional commits for which replaced data is retained, so that in-flight queries can still read it.
GRACE_COMMITS = 4
_MANIFEST = "_commit.json"


class Journal:
    """A commit log for the tables in a directory. Commits are numbered consecutively from 0."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._known = 0, {"tables": {}, "marks": {}}
        self._written: dict[str, list[OwnFolder]] = {}
        self._replaced: deque[list[OwnFolder]] = deque()

    def commit_folder(self, commit_number: int) -> Folder:
        return self.folder / f"commit={commit_number:09d}"

    def next_number(self) -> int:
        """Return the next commit number, which equals the number of existing commits."""
        return self._head()[0]

    def _head(self) -> tuple[int, dict]:
        """Return the commit count and latest manifest, probing only for commits newer than the cached head."""
        head = self._known
        count, step = head[0], 1
        while step:
            exists = self.commit_folder(count + step - 1).exists()
            count, step = (count + step, step * 2) if exists else (count, step // 2)
        if count > head[0]:
            self._known = head = count, json.loads(
                self.commit_folder(count - 1).read_text(_MANIFEST)
            )
        return head

    def marks(self) -> dict:
        """Return the commit metadata stored alongside the tables, such as the batch number."""
        return self._head()[1]["marks"]

    def commits_of(self, name: str) -> range:
        """Return the range of commits since a table was created or last replaced."""
        count, manifest = self._head()
        return range(manifest["tables"].get(name, {}).get("since", count), count)

    def find(self, name: str) -> DataFrame | None:
        """Return a table as of the latest commit, or None if it has never been committed."""
        if not (commits := self.commits_of(name)):
            return None
        schema = StructType.fromJson(self._head()[1]["tables"][name]["schema"])
        table_dirs = (
            self.commit_folder(commit_number) / f"table={name}"
            for commit_number in commits
        )
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.uri
        )
        return reader.parquet(
            *(table_dir.uri for table_dir in table_dirs if table_dir.exists())
        )[schema.names]

    def read(self, name: str) -> DataFrame:
        """Read a committed table, raising ``LookupError`` if it does not exist."""
        df = self.find(name)
        if df is None:
            raise LookupError(f"{self.folder.uri} has no table {name}")
        return df

    def stream(self, name: str, **partition_spec: str) -> DataFrame:
        """Stream the commits of an append-only table, or of one ``column=value`` partition."""
        partition_path = "".join(
            f"/{column}={value}" for column, value in partition_spec.items()
        )
        reader = self.folder.spark.readStream.schema(
            self.read(name).drop(*partition_spec).schema
        )
        return reader.parquet(
            f"{self.folder.uri}/commit=*/table={name}{partition_path}"
        )

    def open_with(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Initialize an empty journal with a table. Does nothing if the journal already has commits."""
        if self.next_number() == 0:
            with self.commit() as commit:
                commit.append(name, df, partition_by)

    @contextmanager
    def commit(self, **marks) -> Iterator["Commit"]:
        """Stage writes and publish them atomically if the ``with`` block and all writes succeed."""
        commit_number, last_manifest = self._head()
        attempt = OwnFolder.new(self.folder, "_attempt")
        commit = Commit(
            self,
            commit_number,
            attempt,
            dict(last_manifest["tables"]),
            last_manifest["marks"] | marks,
        )
        try:
            yield commit
            commit.flush()
            manifest = {"tables": commit.tables, "marks": commit.marks}
            attempt.write_text(_MANIFEST, json.dumps(manifest))
            commit_dir = attempt.move_to(self.commit_folder(commit_number))
            self._known = commit_number + 1, manifest
            self._expire(commit, commit_dir)
        finally:
            commit.release()
            attempt.remove()

    def _expire(self, commit: "Commit", folder: OwnFolder) -> None:
        """Delete replaced data after its grace period. Only data written by this instance is deleted."""
        self._replaced.append(
            [
                table_dir
                for name in commit.replaced
                for table_dir in self._written.get(name, [])
            ]
        )
        self._written |= {name: [] for name in commit.replaced}
        for name, table_dirs in self._written.items():
            table_dirs.append(folder / f"table={name}")
        if len(self._replaced) > GRACE_COMMITS:
            for table_dir in self._replaced.popleft():
                table_dir.remove()


class Commit:
    """The staged writes of one batch, not yet visible to readers."""

    def __init__(
        self, journal: Journal, number: int, attempt: Folder, tables: dict, marks: dict
    ):
        self.journal = journal
        self.number = number
        self.tables = tables
        self.marks = marks
        self.replaced: list[str] = []
        self._attempt = attempt
        self._pending: list[tuple[DataFrameWriter, str]] = []
        self._shared: list[DataFrame] = []

    def share(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame used by multiple writes until the commit ends. Lost blocks are recomputed."""
        self._shared.append(df.persist())
        return df

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table. Each table may be written at most once per commit."""
        self.tables.setdefault(
            name, {"schema": df.schema.jsonValue(), "since": self.number}
        )
        self._pending.append(
            (df.write.partitionBy(*partition_by), (self._attempt / f"table={name}").uri)
        )

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self.tables.pop(name, None)
        self.replaced.append(name)
        self.append(name, df)

    def flush(self) -> None:
        """Run the pending writes concurrently so that small tables do not wait for large ones."""
        pending, self._pending = self._pending, []
        spark = self._attempt.spark
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(writer.parquet), uri)
                for writer, uri in pending
            ]
        for future in futures:
            future.result()

    def release(self) -> None:
        """Unpersist the DataFrames cached by :meth:`share`."""
        for df in reversed(self._shared):
            df.unpersist()
