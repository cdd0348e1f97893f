"""Small synthetic corpora for tests."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row doc key hash size range count start end spans lines words bytes shard depth score label draw stratum "
    "fingerprint leader root weight target taken left cut copies anchor covered n_bytes n_words a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and a single language and source."""
    return spark.createDataFrame(
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank, non-ASCII and very long texts, and duplicate rows and IDs."""
    rng = random.Random(7)
    page = "\n".join(random_text(rng, 30) for _ in range(5))
    return [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \t\r\n\v\f", "en", ""),
        (4, "Ünï ÇODE text 😀 \x00 \x1c İ x", "de", "é"),
        (5, page, "en", "web"),
        (5, page, "en", "web"),
        (6, random_text(rng, 60), "en", "Web"),
        (6, random_text(rng, 70), None, "Web"),
        (None, page + "\n" + random_text(rng, 1), "en", None),
        (None, random_text(rng, 55), "fr", "web"),
        (-7, "x" * 300_000, "en", "web"),
        (2**40, random_text(rng, 70_000) + "\n" + page, "en", "books"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, ignoring order but counting duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
