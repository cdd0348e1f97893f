"""Build training shards from raw documents: filter toxic text, deduplicate, decontaminate, then mix and shard.

Each stage takes a Spark session, the previous stage's output, and the input table directory. Every stage except
the last preserves its input columns. Empty input produces empty output. Null and empty texts are treated as
duplicates of each other and are never sampled during mixing.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from weirline.llm import decontamination, mixing, sharding, simhash, toxicity
from weirline.llm.corpus import read_corpus_table, stored
from weirline.llm.queries import train_toxicity_classifier
from weirline.session import build_session
from weirline.sources.folders import create_run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, train_toxicity_classifier(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 4, keeping one row (lowest ID) per cluster."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same word count with cyclic source weights 1, 2, 3. Documents appear once per sampled epoch."""
    return mixing.draw_mix(docs, mixing.cyclic_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a shard of at most 16 MiB of text, then rebalance and sort partitions by shard."""
    return (
        sharding.assign_shards(docs)
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's ``documents``. Each is written as Parquet under ``spark.checkpoint.dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    run_folder = create_run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), run_folder / name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables",
        help="the folder that holds documents, labels and benchmark as Parquet",
    )
    parser.add_argument("output", help="a new folder, which gets one folder per shard")
    args = parser.parse_args()
    run(build_session(), args.tables).write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
