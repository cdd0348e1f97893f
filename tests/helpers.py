"""Helpers for building small test topics and inspecting results and query plans."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.models import EPOCH, Record
from tests.odd_tables import TABLE_SCHEMAS
from weirline.records import RECORD_SCHEMA
from weirline.sources.folders import Folder
from weirline.streaming.job import StreamJob


def record(
    offset, key="k", value="v", *, at=0.0, arrived=None, partition=0, headers=None
) -> Record:
    """Build a record with event time ``at`` and arrival time ``arrived`` (default: ``offset``), in epoch seconds."""
    timestamps = (
        EPOCH + timedelta(seconds=seconds)
        for seconds in (at, offset if arrived is None else arrived)
    )
    return Record(partition, offset, *timestamps, key, value, headers)


def make_payload(category, message="m") -> str:
    return json.dumps({"category": category, "value": message}, separators=(",", ":"))


def to_arrow_table(records: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [Record(*row)._asdict() for row in records],
        pa.schema(TABLE_SCHEMAS["input_records"]),
    )


def create_records_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(records))


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def count_scanned_rows(df: DataFrame) -> int:
    """Return the total output row count of the Parquet scans. ``df`` must already have been collected."""

    def visit(node) -> int:
        if "QueryStage" in node.nodeName():
            return visit(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            visit(node.children().apply(i)) for i in range(node.children().size())
        )

    return visit(df._jdf.queryExecution().executedPlan().executedPlan())


def max_output_rows(df: DataFrame) -> int:
    """Return the largest output row count of any plan operator. ``df`` must already have been executed."""

    def visit(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        if "QueryStage" in node.nodeName():
            return visit(node.plan())
        n_rows = (
            node.metrics().apply("numOutputRows").value()
            if node.metrics().contains("numOutputRows")
            else 0
        )
        return max(
            [
                n_rows,
                *(
                    visit(node.children().apply(i))
                    for i in range(node.children().size())
                ),
            ]
        )

    return visit(df._jdf.queryExecution().executedPlan())


def shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the columns of each shuffle in a collected DataFrame's plan, excluding shuffles upstream of a cache."""

    def visit(node) -> list[list[str]]:
        if "QueryStage" in node.nodeName():
            return visit(node.plan())
        shuffles = (
            [list(node.schema().fieldNames())] if node.nodeName() == "Exchange" else []
        )
        return shuffles + [
            cols
            for i in range(node.children().size())
            for cols in visit(node.children().apply(i))
        ]

    return visit(df._jdf.queryExecution().executedPlan().executedPlan())


def split(items: list, n_chunks: int) -> list[list]:
    return [
        items[len(items) * i // n_chunks : len(items) * (i + 1) // n_chunks]
        for i in range(n_chunks)
    ]


class FileBackedTopic:
    """A test topic that stores each batch of records as a separate Parquet file."""

    def __init__(self, folder: Folder):
        self.path = Path((folder / "feed").create().uri)
        self.stream = folder.spark.readStream.schema(RECORD_SCHEMA).parquet(
            str(self.path)
        )

    def deliver(self, records: Iterable[tuple]) -> DataFrame:
        pq.write_table(
            to_arrow_table(records),
            self.path / f"{len(list(self.path.iterdir()))}.parquet",
        )
        return self.stream

    def run(self, job: StreamJob, *batches: Iterable[tuple]):
        """Restart the job after writing each batch, then return the job."""
        for records in batches:
            job.run(self.deliver(records))
        return job
