"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    crc32,
    lit,
    regexp_count,
    sort_array,
    struct,
    when,
    xxhash64,
)

from weirline.plans.joins import BROADCAST_ROWS, broadcast_if_small, join_summaries
from weirline.session import defaulting
from weirline.sources.folders import Folder
from weirline.sources.tables import table_location

# Words are runs of characters delimited by ASCII whitespace.
SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table without enforcing a schema."""
    return spark.read.parquet(table_location(spark, data_dir, name).uri)


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")


def document_key() -> Column:
    """Return the composite join key ``doc`` (id and text hash), which is safe for null or duplicate ids."""
    # A nullable hash matches the key's type after it is stored, so joining the two needs no cast or extra shuffle.
    return struct(
        "doc_id", when(col("text").isNotNull(), xxhash64("text")).alias("text_hash")
    ).alias("doc")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``num_folds``, equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def column_type(rows: DataFrame, name: str) -> str:
    return rows.schema[name].dataType.simpleString()


def pack_row(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` alongside the input row, nested in a ``row`` struct to avoid name collisions."""
    return docs.select(struct("*").alias("row"), *columns)


def unpack_row(rows: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding the given columns or overwriting fields with the same name."""
    row = col("row")
    for name, column in ({name: col(name) for name in names} | columns).items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on the ``doc`` key, leaving the remaining rows unchanged."""
    rejected_keys = broadcast_if_small(rejected.select("doc").distinct())
    return unpack_row(
        pack_row(docs, document_key()).join(rejected_keys, "doc", "left_anti")
    )


def with_summaries(
    rows: DataFrame, summaries: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Join materialized summaries on non-null keys: broadcast if the row count is small, else ``join_summaries``."""
    if summaries.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(summaries), list(keys))
    return join_summaries(rows, summaries, keys, size)


def stored(rows: DataFrame, folder: Folder, **options: str) -> DataFrame:
    """Write a new Parquet table and read it back. The write's shuffle files are cleaned up immediately."""
    spark = rows.sparkSession
    with defaulting(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.options(**options).parquet(folder.uri)
    return spark.read.schema(rows.schema).parquet(folder.uri)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent half-open spans (``doc``, ``start``, ``end``).

    Returns one row per document with the sorted, merged ``spans`` and their total length, ``covered``.
    """
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = (
        spans.groupBy("doc", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("opens", col("start") > prev_max_end)
    )
    numbered = flagged.withColumn("span", count_if("opens").over(doc_window))
    merged = numbered.groupBy("doc", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("doc").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("covered"),
    )
