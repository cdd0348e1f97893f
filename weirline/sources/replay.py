"""Replay a stored table as a topic, delivered in ordered batches (instalments)."""

from collections.abc import Callable, Iterator, Sequence
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, try_divide, unix_micros

from weirline.plans.joins import broadcast_if_small
from weirline.plans.ordering import estimate_quantile_boundaries, with_bucket
from weirline.sources.folders import scratch_folder
from weirline.sources.tables import (
    micro_batch_bytes,
    read_table,
    stream_table,
    table_location,
)

MIN_RECORDS_PER_FILE = 16_000
# Parquet's default row group size (a row group is read by a single task), and the minimum input size per parsing task.
ROW_GROUP_BYTES = 128 * 2**20
PARSED_BYTES_PER_TASK = 512 * 1024

# Takes (rows, their source records, source record count, batch count) and adds an ``instalment`` column to the rows.
BatchSplitter = Callable[[DataFrame, DataFrame, int, int], DataFrame]


def by_arrival(
    rows: DataFrame, records: DataFrame, total: int, instalments: int
) -> DataFrame:
    """Add an ``instalment`` column that buckets rows by ascending arrival time."""
    arrival_us = unix_micros("arrived_at")
    return with_bucket(
        rows,
        "instalment",
        arrival_us,
        estimate_quantile_boundaries(records, arrival_us, instalments, total),
    )


def by_offset(
    rows: DataFrame, records: DataFrame, total: int, instalments: int
) -> DataFrame:
    """Add an ``instalment`` column that buckets rows by ascending offset within each partition."""
    offset = col("record_offset").cast("double")
    offset_ranges = records.groupBy("partition_id").agg(
        F.min(offset).alias("lowest"), F.max(offset).alias("highest")
    )
    normalized_offset = try_divide(
        offset - col("lowest"), col("highest") - col("lowest")
    )
    batch_index = least(
        floor(normalized_offset * instalments), lit(instalments - 1)
    ).alias("instalment")
    return rows.join(broadcast_if_small(offset_ranges), "partition_id").select(
        *rows.columns, batch_index
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] | Callable[[DataFrame], DataFrame] = ("*",),
    cut: BatchSplitter = by_arrival,
    restarts: int = 0,
) -> Iterator[DataFrame]:
    """:func:`replay` a table in enough batches to fit the micro-batch size and allow for ``restarts`` restarts.

    ``columns`` is either the columns to copy or a transform to apply to the records. A table that
    needs only one batch is streamed in place, since jobs sort within a batch.
    """
    size = table_location(spark, data_dir, name).size()
    transform = (
        _parallelize_parse(columns, size)
        if callable(columns)
        else methodcaller("select", *columns)
    )
    instalments = 1 + max(restarts, size // micro_batch_bytes(spark))
    if instalments == 1:
        yield transform(stream_table(spark, data_dir, name))
    else:
        yield from replay(
            read_table(spark, data_dir, name), cut, instalments, transform
        )


def _parallelize_parse(
    parse: Callable[[DataFrame], DataFrame], size: int
) -> Callable[[DataFrame], DataFrame]:
    """Wrap ``parse`` to first repartition a table that may be a single row group. Larger tables skip the shuffle."""

    def repartition_and_parse(records: DataFrame) -> DataFrame:
        num_partitions = min(
            size // PARSED_BYTES_PER_TASK,
            records.sparkSession.sparkContext.defaultParallelism,
        )
        return parse(
            records.repartition(num_partitions)
            if num_partitions > 1 and size < ROW_GROUP_BYTES
            else records
        )

    return repartition_and_parse


def replay(
    records: DataFrame,
    cut: BatchSplitter,
    instalments: int,
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> Iterator[DataFrame]:
    """Apply ``transform``, publish the rows in batches, and yield the topic's stream after each batch.

    The rows are written once and each batch is published by an atomic rename, so readers never see
    a partial batch. The topic is a temporary copy that is deleted when the iteration ends.
    """
    spark = records.sparkSession
    rows = transform(records)
    total = records.count()
    with scratch_folder(spark, "replay") as folder:
        staging_dir = folder / "waiting"
        topic_dir = folder / "topic"
        # Write enough files for all cores to read each batch in parallel, even if the source is a single file.
        records_per_file = max(
            MIN_RECORDS_PER_FILE,
            total // (instalments * spark.sparkContext.defaultParallelism),
        )
        writer = cut(rows, records, total, instalments).write.option(
            "maxRecordsPerFile", records_per_file
        )
        writer.partitionBy("instalment").parquet(staging_dir.uri)
        if not staging_dir.glob("instalment=*"):
            rows.write.parquet((staging_dir / "instalment=0").uri)
        stream = spark.readStream.schema(rows.schema).parquet((topic_dir / "*").uri)
        batch_dirs = sorted(
            staging_dir.glob("instalment=*"),
            key=lambda path: int(path.name.partition("=")[2]),
        )
        for batch_index, batch_dir in enumerate(batch_dirs):
            batch_dir.move_to(topic_dir / str(batch_index))
            yield stream
