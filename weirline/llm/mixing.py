"""Mix sources according to target weights, with exact word budgets.

A seeded hash puts the documents of each source in a random order. The source is sampled in that order, epoch
after epoch, until its budget is reached. The order is partitioned into about sqrt(n) hash ranges, so a prefix sum
over n documents is one sum within each range and one across ranges, and no task sorts a whole source.
Only keys and sizes are shuffled, with duplicate rows aggregated into one; the texts are not.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    format_string,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_substr,
    row_number,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from weirline.llm.corpus import (
    SPACE_PATTERN,
    WORD_PATTERN,
    pack_row,
    unpack_row,
    word_count,
)
from weirline.plans.joins import broadcast_if_small, join_null_safe
from weirline.plans.shapes import cut_lineage, explode_range

MAX_EPOCHS = 3


def cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign repeating weights 1, 2, ..., ``period`` to the sources in code point order, nulls last."""
    sort_order = asc_nulls_last("source")
    partitioned = docs.select("source").distinct().repartitionByRange(sort_order)
    sources = cut_lineage(partitioned.withColumn("range", spark_partition_id()))
    sizes = dict(sources.groupBy("range").count().collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=0,
        )
    )
    rank = get(lit(offsets), "range") + row_number().over(
        Window.partitionBy("range").orderBy(sort_order)
    )
    return sources.select("source", ((rank - 1) % period + 1).alias("weight"))


def _with_target_sizes(
    sources: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    sources = cut_lineage(sources)
    budget = sources.agg(F.sum("source_size")).first()[0] if budget is None else budget
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    per_weight = 0.0
    while True:
        is_capped = capacity <= weight * per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        ).first()
        next_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else per_weight
        )
        if next_per_weight <= per_weight:
            return sources.withColumn(
                "target", least(capacity.cast("double"), weight * per_weight)
            )
        per_weight = next_per_weight


def _exclusive_running_sum(column: str, window: Window) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def _sampling_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("key")


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times with a zero-based ``copy`` index. Large expansions are spread across tasks."""
    bounds = {"first_copy": lit(0).cast("bigint"), "last_copy": col("copies") - 1}
    return explode_range(
        df.filter(col("copies") > 0).withColumns(bounds), *bounds, "copy"
    ).drop(*bounds)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document. ``budget`` defaults to the corpus word count.

    ``docs`` has a ``source`` column, where null is a valid source, and ``weights`` maps sources to a ``weight``.
    A source with a missing or non-positive weight contributes nothing; if it has several, the largest is used.

    Returns ``doc_id``, ``source``, the random ``key``, ``size`` in words, the source's ``source_size`` and ``target``,
    ``words_before`` in the source's sampling order, and ``taken``, the words sampled across all epochs. A source's
    ``taken`` sums to its rounded target. Duplicate rows are adjacent in the order and counted separately. The plan
    depends on the rows and the seed, not on partitioning.
    """
    doc_sizes = docs.select(
        "doc_id", "source", _sampling_key(seed), word_count().alias("size")
    )
    distinct_docs = cut_lineage(
        doc_sizes.groupBy(doc_sizes.columns).agg(
            count("*").alias("copies"), F.sum("size").alias("words")
        )
    )
    totals = distinct_docs.groupBy("source").agg(
        F.sum("words").alias("source_size"), ceil(sqrt(count("*"))).alias("ranges")
    )
    max_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = join_null_safe(totals, max_weights, ["source"], "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = broadcast_if_small(_with_target_sizes(weighted, budget, max_epochs))

    key_range = struct("source", floor(col("key") / 2.0**64 * col("ranges")))
    df = join_null_safe(distinct_docs, sources, ["source"]).withColumn(
        "range", key_range
    )
    range_sizes = df.groupBy("range").agg(F.sum("words").alias("words"))
    range_start = _exclusive_running_sum(
        "words", Window.partitionBy("range.source").orderBy("range")
    ).alias("range_start")
    start = col("range_start") + _exclusive_running_sum(
        "words", Window.partitionBy("range").orderBy("key")
    )
    df = df.join(range_sizes.select("range", range_start), "range")
    df = _explode_copies(
        df.select(
            *doc_sizes.columns, "source_size", "target", "copies", start.alias("start")
        )
    )
    df = df.withColumn("words_before", col("start") + col("copy") * col("size"))

    target_words = F.round("target").cast("bigint")
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_words = least(
        greatest(target_words % epoch_size - col("words_before"), lit(0)), "size"
    )
    sampled_words = (
        call_function("div", target_words, epoch_size) * col("size")
        + partial_epoch_words
    ).alias("taken")
    return df.select(
        *doc_sizes.columns, "source_size", "target", "words_before", sampled_words
    )


def _compute_epoch_cutoffs(plan: DataFrame) -> DataFrame:
    """Return each source's full ``epochs``, the ``cut_key`` ending its partial epoch, and ``cut_words`` taken there."""
    target_words = F.round("target").cast("bigint")
    nonempty = plan.filter(col("size") > 0).withColumn(
        "rest", target_words % greatest("source_size", lit(1))
    )
    within_budget = nonempty.filter(col("words_before") <= col("rest"))
    cutoff = struct(
        col("key").alias("cut_key"), expr("rest - words_before AS cut_words"), "size"
    )
    epochs = F.max(call_function("div", target_words, col("source_size"))).alias(
        "epochs"
    )
    return (
        within_budget.groupBy("source")
        .agg(epochs, F.max(cutoff).alias("cut"))
        .select("source", "epochs", "cut.*")
    )


def draw_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build the corpus that ``plan_mix`` describes: each row, with its original columns, once per epoch sampling it.

    The one text per source in which the budget runs out is truncated at a word boundary, and its ``n_chars`` is
    updated if that column exists. Documents without words are never sampled.
    """
    cutoffs = broadcast_if_small(
        _compute_epoch_cutoffs(plan_mix(docs, weights, budget, max_epochs, seed))
    )
    df = join_null_safe(
        pack_row(
            docs.filter(col("text").rlike(WORD_PATTERN)),
            col("source"),
            _sampling_key(seed),
        ),
        cutoffs,
        ["source"],
    )
    copies = col("epochs").cast("int") + (col("key") < col("cut_key")).cast("int")
    full_docs = df.withColumn("epoch", explode(array_repeat(lit(0), copies)))

    cutoff_docs = df.filter(col("key") == col("cut_key")).dropDuplicates(["source"])
    cutoff_docs = _explode_copies(
        cutoff_docs.withColumn("copies", expr("(cut_words + size - 1) div size"))
    )
    remaining_words = col("cut_words") - col("copy") * col("size")
    first_words = regexp_substr(
        "row.text",
        format_string(rf"\A(?:{SPACE_PATTERN}*+{WORD_PATTERN}+){{%d}}+", "left"),
    )
    truncated = cutoff_docs.withColumn("left", remaining_words).withColumn(
        "cut", when(col("left") < col("size"), first_words)
    )
    length_columns = (
        {"n_chars": coalesce(length("cut"), "row.n_chars")}
        if "n_chars" in docs.columns
        else {}
    )
    return unpack_row(full_docs).union(
        unpack_row(truncated, text=coalesce("cut", "row.text"), **length_columns)
    )
