"""Estimate the probability that a record's call fails, using only the record's own features.

Each feature value (``trait``) shifts the baseline log-odds of failure according to its historical
failure rate. Training only requires counts, and the model is a DataFrame of any size.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    lit,
    log,
    struct,
    try_divide,
    xxhash64,
)

from weirline.functions.headers import has_header, last_header_text
from weirline.functions.text import byte_length
from weirline.operators.payloads import with_category
from weirline.plans.joins import broadcast_if_small
from weirline.plans.ordering import number_order
from weirline.plans.scans import with_running_aggregates
from weirline.records import CAUSE_HEADER

# Pseudo-count that smooths each feature value's failure rate towards the overall rate.
PRIOR_RECORDS = 25
RISK_STEPS = 1_000_000
RISK_FEATURES = ("category", "has_key", "size_class", "origin", "failed_before")


def with_risk_features(records: DataFrame) -> DataFrame:
    """Add ``traits``: a 64-bit hash of the name and value of each feature in ``RISK_FEATURES``."""
    values = (
        struct("category", "malformed"),
        col("record_key").isNotNull(),
        floor(log(4.0, byte_length("record_value") + 1)),
        last_header_text("headers", "origin"),
        has_header("headers", CAUSE_HEADER),
    )
    features = array(
        *(
            xxhash64(lit(name), value)
            for name, value in zip(RISK_FEATURES, values, strict=True)
        )
    )
    return with_category(records).select(*records.columns, features.alias("traits"))


@dataclass(frozen=True)
class RiskModel:
    """The baseline log-odds of failure, and the log-odds ``shift`` for each ``trait`` seen in training."""

    base_log_odds: float
    shifts: DataFrame

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``risk``, the failure probability, to records that have a ``traits`` column."""
        scored = records.withColumn("log_odds", lit(self.base_log_odds))
        for i in range(len(RISK_FEATURES)):
            joined = scored.withColumn("trait", col("traits")[i]).join(
                self.shifts, "trait", "left"
            )
            log_odds = col("log_odds") + coalesce("shift", lit(0.0))
            scored = joined.select(*records.columns, log_odds.alias("log_odds"))
        return scored.select(
            *records.columns, (1 / (1 + exp(-col("log_odds")))).alias("risk")
        )


def train_risk(examples: DataFrame) -> RiskModel:
    """Train a model on records with ``traits`` and the label ``failed``."""
    record_count, failure_count = examples.agg(count("*"), count_if("failed")).first()
    base_rate = (failure_count + 1) / (record_count + 2)
    base_log_odds = math.log(base_rate / (1 - base_rate))
    rate = (count_if("failed") + PRIOR_RECORDS * base_rate) / (
        count("*") + PRIOR_RECORDS
    )
    by_feature = examples.select("failed", explode("traits").alias("trait")).groupBy(
        "trait"
    )
    return RiskModel(
        base_log_odds,
        broadcast_if_small(
            by_feature.agg((_log_odds(rate) - base_log_odds).alias("shift"))
        ),
    )


def compute_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the class counts and ROC ``auc``.

    AUC is the probability that a failed record scores higher than a successful one, with ties counting half.
    """
    buckets = scored.groupBy(floor(col("risk") * RISK_STEPS).alias("step")).agg(
        count_if("failed").alias("failed"), count_if(~col("failed")).alias("passed")
    )
    ranked = with_running_aggregates(
        buckets, [], number_order("step"), {"passed_so_far": (F.sum, col("passed"))}
    )
    u_statistic = F.sum(col("failed") * (col("passed_so_far") - col("passed") / 2))
    return ranked.agg(
        F.sum("failed").alias("failed_records"),
        F.sum("passed").alias("passed_records"),
        try_divide(u_statistic, F.sum("failed").cast("double") * F.sum("passed")).alias(
            "auc"
        ),
    )


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
