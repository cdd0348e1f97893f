"""Jobs that estimate key cardinality, delay quantiles and hot keys with low state and shuffle cost."""

from pyspark.sql import DataFrame, SparkSession

from weirline.functions.times import MINUTE_MS
from weirline.operators import sketches
from weirline.operators.payloads import select_categorized
from weirline.records import ARRIVAL_ORDER
from weirline.sources.folders import create_run_folder
from weirline.sources.tables import read_table, stream_table
from weirline.streaming.estimates import AffectedKeysJob

GROWTH_SPAN_MS = 10 * MINUTE_MS
DELAY_PERMILLES = (500, 900, 990, 999)
HOT_KEY_ONE_IN = 1_000


def approx_store_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each partition's cumulative distinct key count every ten minutes, without storing the keys."""
    return sketches.estimate_key_growth(
        read_table(spark, sf_dir, "input_records"), GROWTH_SPAN_MS
    )


def approx_affected_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct key count per category and minute in a streaming job."""
    job = AffectedKeysJob(create_run_folder(spark, "affected-keys"))
    job.run(stream_table(spark, sf_dir, "input_records"))
    return job.results()


def approx_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of arrival delay per category, as a basis for grace periods."""
    records = select_categorized(
        read_table(spark, sf_dir, "input_records"), *ARRIVAL_ORDER, "created_at"
    ).distinct()
    return sketches.estimate_delay_quantiles(records, DELAY_PERMILLES)


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the keys that account for at least 0.1% of the traffic, without counting every key."""
    return sketches.find_hot_keys(
        read_table(spark, sf_dir, "input_records"), HOT_KEY_ONE_IN
    )
