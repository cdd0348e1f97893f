"""Feature extraction and train/test splitting shared by the models."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    sort_array,
    unhex,
    unix_micros,
)

TRAINING_FRACTION = Fraction(4, 5)


def words(text: Column | str) -> Column:
    """Tokenize the full text into sorted, distinct, lowercase words.

    Numbers are dropped because they are mostly ids and durations.
    """
    tokens = regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}]+"), 0
    )
    return sort_array(array_distinct(tokens))


def wording_id() -> Column:
    """Return a compact hash key that identifies rows with the same ``words``."""
    return unhex(sha2(array_join("words", " "), 256))


def before_cutoff(records: DataFrame, fraction: Fraction = TRAINING_FRACTION) -> Column:
    """Return a predicate for records that arrived in the first ``fraction`` of the time range of ``records``.

    Models are trained on these records and evaluated on later ones, as they would be in production.
    """
    arrival_micros = unix_micros("arrived_at")
    first, last = records.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    return (
        lit(False)
        if first is None
        else arrival_micros < first + ceil((last - first) * fraction)
    )
