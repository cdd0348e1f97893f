"""Cluster related dead letters by their text, regardless of their declared category.

Dead letters and words form a bipartite graph, and a group is a community in it: nodes more densely connected than
expected by chance (bipartite modularity, Barber, 2007). The algorithm starts from many small groups and merges them
while modularity increases, so the data determines the number of groups. Every step joins or aggregates the edges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    least,
    log,
    struct,
    xxhash64,
)

from weirline.functions.headers import causes, last_cause
from weirline.learning.features import wording_id, words
from weirline.operators.dead_letters import cause_pattern
from weirline.operators.payloads import with_message
from weirline.plans.joins import broadcast_if_small, join_summaries
from weirline.plans.shapes import cut_lineage

# Group id for dead letters with no distinguishing words.
EMPTY_TEXT_GROUP_ID = 0
# Sums are compared at this precision so that summation order does not affect tie-breaking.
DECIMALS = 9


def with_text_features(dead_letters: DataFrame) -> DataFrame:
    """Add ``category``, the ``words`` of the message and all causes, and a ``headline`` with its numbers masked.

    Falls back to the raw record value when the payload has no message.
    """
    message = coalesce("message", "record_value")
    features = {
        "words": words(concat_ws(" ", message, causes("headers"))),
        "headline": cause_pattern(concat_ws(" / ", message, last_cause("headers"))),
    }
    return with_message(dead_letters).withColumns(features).drop("message")


def assign_groups(dead_letters: DataFrame) -> DataFrame:
    """Add ``group_id`` to dead letters that have a ``words`` column.

    Records with the same word set (``wording``) collapse into one weighted node, so the cost of an
    iteration depends on the number of distinct wordings, not on how often a failure repeats.
    """
    keyed = dead_letters.withColumn("wording", wording_id())
    wordings = cut_lineage(keyed.groupBy("wording", "words").count())
    edges = _build_edges(wordings)
    previous_count = None
    while (group_count := edges.select("group_id").distinct().count()) not in (
        0,
        previous_count,
    ):
        edges = _update_groups(edges)
        previous_count = group_count
    wording_groups = wordings.select("wording", "count").join(
        edges.select("wording", "group_id").distinct(), "wording", "left"
    )
    assignments = cut_lineage(wording_groups.fillna({"group_id": EMPTY_TEXT_GROUP_ID}))
    return join_summaries(keyed, assignments, ["wording"], "count").select(
        *dead_letters.columns, "group_id"
    )


def _build_edges(wordings: DataFrame) -> DataFrame:
    """Build wording-word edges with a ``weight``, both nodes' total weights, and an initial ``group_id``.

    The initial group is the hash of the wording's rarest word. Weights sum to one: each dead letter
    contributes equally, split across its words by inverse document frequency (IDF).
    """
    tokens = wordings.select("wording", "count", explode("words").alias("word"))
    record_count = wordings.agg(F.sum("count")).first()[0]
    doc_freqs = cut_lineage(
        tokens.groupBy("word")
        .agg(F.sum("count").alias("letters"))
        .filter(col("letters") < record_count)
    )
    idf = log(record_count / col("letters"))
    wording_window = Window.partitionBy("wording")
    edges = cut_lineage(
        join_summaries(tokens, doc_freqs, ["word"], "letters").select(
            "wording",
            "word",
            (col("count") * idf / F.sum(idf).over(wording_window)).alias("weight"),
            col("count").alias("wording_weight"),
            xxhash64(
                F.min(struct("letters", "word")).over(wording_window)["word"]
            ).alias("group_id"),
        )
    )
    total_weight = edges.agg(F.sum("weight")).first()[0]
    edges = edges.withColumns(
        {name: col(name) / total_weight for name in ("weight", "wording_weight")}
    )
    word_weights = cut_lineage(
        edges.groupBy("word").agg(F.sum("weight").alias("word_weight"))
    )
    return cut_lineage(join_summaries(edges, word_weights, ["word"], "word_weight"))


def _update_groups(edges: DataFrame) -> DataFrame:
    """Run one iteration: assign each word to its best group (``home``), merge groups, then reassign wordings."""
    word_groups = cut_lineage(
        _select_best_group(edges, "word", "group_id").withColumnRenamed("best", "home")
    )
    assigned_edges = cut_lineage(
        join_summaries(edges.drop("word_weight"), word_groups, ["word"], "word_weight")
    )
    merged = assigned_edges.join(
        broadcast_if_small(_find_group_merges(assigned_edges)), "home", "left"
    )
    wording_groups = _select_best_group(
        merged.withColumn("home", coalesce("into", "home")), "wording", "home"
    )
    return cut_lineage(
        edges.drop("group_id").join(
            wording_groups.select("wording", col("best").alias("group_id")), "wording"
        )
    )


def _select_best_group(edges: DataFrame, node_col: str, group_col: str) -> DataFrame:
    """Return each node's ``best`` group: the one where its edge weight most exceeds that expected by chance."""
    group_shares = broadcast_if_small(
        edges.groupBy(group_col).agg(F.sum("weight").alias("share"))
    )
    weight_col = f"{node_col}_weight"
    candidates = (
        edges.groupBy(node_col, weight_col, group_col)
        .agg(F.sum("weight").alias("weight"))
        .join(group_shares, group_col)
    )
    excess = F.round(col("weight") / col(weight_col) - col("share"), DECIMALS).alias(
        "excess"
    )
    return candidates.groupBy(node_col, weight_col).agg(
        F.max(struct(excess, group_col))[group_col].alias("best")
    )


def _find_group_merges(assigned_edges: DataFrame) -> DataFrame:
    """Map each merging group (``home``) to its target group (``into``).

    Each group selects the partner with the highest positive modularity gain. Mutual pairs are merged,
    along with every group that selected either member.
    """
    group_edges = cut_lineage(
        assigned_edges.groupBy("group_id", "home").agg(F.sum("weight").alias("weight"))
    )
    outgoing = group_edges.selectExpr(
        "group_id AS home", "home AS partner", "weight AS sent", "0D AS received"
    )
    bidirectional = outgoing.union(
        group_edges.selectExpr("home", "group_id", "0D", "weight")
    )
    degrees = bidirectional.groupBy("home").agg(
        F.sum("sent").alias("letters"), F.sum("received").alias("words")
    )
    pair_weights = (
        bidirectional.filter("home <> partner")
        .groupBy("home", "partner")
        .agg(expr("sum(sent + received) AS tie"))
    )
    pairs = pair_weights.join(degrees, "home").join(
        degrees.toDF("partner", "its_letters", "its_words"), "partner"
    )
    gains = pairs.withColumn(
        "gain", expr("float(tie - (letters * its_words + words * its_letters))")
    )
    best_partner = F.max(struct("gain", "partner"))["partner"].alias("partner")
    candidates = cut_lineage(gains.filter("gain > 0").groupBy("home").agg(best_partner))
    mutual = candidates.intersect(candidates.select("partner", "home"))
    return candidates.join(
        mutual.select("partner", least("home", "partner").alias("into")), "partner"
    ).drop("partner")


def tickets(grouped: DataFrame) -> DataFrame:
    """Return one ticket per group with its size, distinct category count and most frequent headline."""
    headline_counts = grouped.groupBy("group_id", "headline").count()
    titles = headline_counts.groupBy("group_id").agg(
        F.max(struct("count", "headline"))["headline"].alias("title")
    )
    group_stats = grouped.groupBy("group_id").agg(
        count("*").alias("group_size"),
        count_distinct("category").alias("category_count"),
    )
    return group_stats.join(titles, "group_id")
