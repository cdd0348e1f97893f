"""Quality rules with cutoffs calibrated to bound the false rejection rate.

A rule rejects a document whose signal, a ratio between 0 and 1, exceeds a cutoff. Cutoffs are calibrated per
stratum on labelled documents using "Learn then Test" (Angelopoulos et al., 2021):

1. Cutoffs on a fixed grid are tested from most to least lenient. A cutoff is certified if an exact binomial
   test rejects the hypothesis that its false rejection rate exceeds the rule's share of the risk budget.
   Fixed-sequence testing needs no multiple-testing correction within the sequence.
2. The significance level is split across rules and strata by a weighted Bonferroni correction.
3. All guarantees then hold simultaneously, so the certified cutoff that best separates the labels can be selected.

Everything is implemented as DataFrame expressions. The texts are read once and never shuffled.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    exp,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    log,
    log1p,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from weirline.llm.corpus import WORD_PATTERN, text_or_empty
from weirline.plans.joins import broadcast_if_small, join_null_safe
from weirline.plans.shapes import cut_lineage, with_column_computed_once

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
GRID_STEPS = 1000


class Rule(NamedTuple):
    """``signal`` is SQL over ``compute_quality_metrics`` columns. ``weight`` sets the share of the risk budget."""

    name: str
    signal: str
    weight: float = 1.0


RULES = (
    Rule("symbols", "try_divide(n_symbols, word_chars)", weight=6),
    Rule("long_words", "1 - try_divide(n_words, word_chars)"),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)"),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)"),
)


def _adjacent_duplicates(items: Column, is_equal) -> Column:
    """Return the items of a sorted array that equal an adjacent item."""
    return F.filter(
        items,
        lambda item, i: is_equal(item, get(items, i - 1))
        | is_equal(item, get(items, i + 1)),
    )


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of ``words`` covered by a trigram that occurs more than once.

    Each trigram is packed into one integer, with its hash in the high bits and its position in the low bits.
    Sorting these finds the few candidate duplicates, and only those are compared word by word.
    """
    words, keys, candidates, starts = map(col, ("words", "keys", "suspects", "starts"))

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    positions = when(size(words) >= 3, sequence(lit(0), size(words) - 3))
    packed = transform(
        positions,
        lambda start: shiftleft(F.hash(*get_trigram(start)).cast("bigint"), 32) + start,
    )
    df = with_column_computed_once(df, "keys", sort_array(packed))
    same_hash = _adjacent_duplicates(
        keys, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
    )
    df = with_column_computed_once(
        df, "suspects", sort_array(transform(same_hash, decode_key))
    )
    same_words = _adjacent_duplicates(candidates, lambda a, b: a["words"] == b["words"])
    df = with_column_computed_once(df, "starts", sort_array(same_words["start"]))
    newly_covered = transform(
        starts, lambda start, i: least(lit(3), start - get(starts, i - 1))
    )
    total = aggregate(
        newly_covered, lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    return df.withColumn("n_repeat_words", coalesce(total, lit(0)))


def compute_quality_metrics(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return the counts used by the rules, along with ``doc_id`` and ``stratum_col`` aliased as ``stratum``.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those that duplicate an earlier line) and ``n_repeat_words``. ``base_failed`` is true for texts
    with fewer than 50 words, including null and empty texts, or when over half of the words are repeated.
    """
    df = docs.select(
        "doc_id", col(stratum_col).alias("stratum"), text_or_empty().alias("text")
    )
    df = with_column_computed_once(
        df,
        "lines",
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    df = with_column_computed_once(
        df, "words", regexp_extract_all("text", lit(WORD_PATTERN), 0)
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    df = df.select(
        "doc_id",
        "stratum",
        "words",
        *(expr.cast("bigint").alias(name) for name, expr in counts.items())
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    base_failed = ((col("n_words") < MIN_WORDS) | too_repetitive).alias("base_failed")
    return _with_repeated_words(df).select(
        "doc_id", "stratum", *counts, "n_repeat_words", base_failed
    )


def _grid_step(rule: Rule) -> Column:
    """Return the index of the lowest grid cutoff that a document's signal does not exceed."""
    return ceil(least(greatest(F.expr(rule.signal), lit(0.0)), lit(1.0)) * GRID_STEPS)


def allowed_rejections(trials: Column, risk: Column, alpha: Column) -> Column:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= alpha, or -1. ``alpha`` must be below 0.5."""
    initial = struct(
        (trials * log1p(-risk)).alias("log_mass"),
        lit(0.0).alias("tail"),
        lit(-1).alias("most"),
    )

    def accumulate_tail(acc: Column, k: Column) -> Column:
        tail = acc["tail"] + exp(acc["log_mass"])
        return struct(
            (acc["log_mass"] + log((trials - k) / (k + 1) * risk / (1 - risk))).alias(
                "log_mass"
            ),
            tail.alias("tail"),
            when(tail <= alpha, k).otherwise(acc["most"]).alias("most"),
        )

    return aggregate(
        sequence(lit(0), (trials * risk).cast("int")), initial, accumulate_tail
    )["most"]


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate cutoffs on ``labels`` (``doc_id``, 0/1 ``quality``), which must be held out from rule design.

    With probability ``confidence``, simultaneously across all strata, the rules together reject at most
    ``max_false_rejection`` of the good documents that pass the base check. This assumes labelled documents are
    sampled at random from their stratum. Null labels are ignored and duplicate rows count once.

    Returns a row per stratum and rule: ``cutoff``, ``n_good``, ``allowed``, ``good_rejected`` and ``bad_rejected``.
    Each cutoff is the midpoint of two observed signals, and ties go to the most lenient. The row is omitted if there
    are too few labels to certify a cutoff, or if no certified cutoff rejects more bad documents than good ones.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
        )
    valid_labels = (
        labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)).distinct()
    )
    labelled = (
        metrics.filter(~col("base_failed")).distinct().join(valid_labels, "doc_id")
    )
    total_weight = math.fsum(rule.weight for rule in rules)
    signals = [
        struct(lit(rule.name), lit(rule.weight / total_weight), _grid_step(rule))
        for rule in rules
    ]
    histogram = cut_lineage(
        labelled.select(
            "stratum", "quality", inline(array(*signals)).alias("rule", "share", "step")
        )
        .groupBy("stratum", "rule", "share", "step")
        .agg(
            count_if(col("quality") == 1).alias("good"),
            count_if(col("quality") == 0).alias("bad"),
        )
    )
    n_strata = max(1, histogram.select("stratum").distinct().count())

    window = Window.partitionBy("stratum", "rule").orderBy(desc("step"))
    good_rejected, bad_rejected = (
        F.sum(name).over(window) - col(name) for name in ("good", "bad")
    )
    # All cutoffs between two observed signals split the labels identically; the midpoint leaves a margin on both sides.
    midpoint = floor((col("step") + lag("step", default=GRID_STEPS).over(window)) / 2)
    candidate = struct(
        (bad_rejected - good_rejected).alias("gain"),
        (midpoint / GRID_STEPS).alias("cutoff"),
        good_rejected.alias("good_rejected"),
        bad_rejected.alias("bad_rejected"),
    )
    rule_stats = (
        histogram.withColumn("candidate", candidate)
        .groupBy("stratum", "rule", "share")
        .agg(
            F.sum("good").alias("n_good"), collect_list("candidate").alias("candidates")
        )
    )
    risk = col("share") * max_false_rejection
    alpha = col("share") * (1 - confidence) / n_strata
    rule_stats = with_column_computed_once(
        rule_stats, "allowed", allowed_rejections(col("n_good"), risk, alpha)
    )
    best = array_max(
        F.filter("candidates", lambda x: x["good_rejected"] <= col("allowed"))
    )
    selected = rule_stats.withColumn("best", best).filter(col("best.gain") > 0)
    return selected.select("stratum", "rule", "n_good", "allowed", "best.*").drop(
        "gain"
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``failed_rules`` (comma-separated names) and ``kept`` (true if the base check and all rules passed).

    A signal equal to its cutoff passes, and a rule with no cutoff for a stratum rejects nothing in that stratum.
    Null is treated as its own stratum.
    """
    cutoff_map = map_from_entries(collect_list(struct("rule", "cutoff"))).alias(
        "cutoffs"
    )
    df = join_null_safe(
        metrics,
        broadcast_if_small(cutoffs.groupBy("stratum").agg(cutoff_map)),
        ["stratum"],
        "left",
    )
    failed_rules = [
        when(_grid_step(rule) / GRID_STEPS > col("cutoffs")[rule.name], rule.name)
        for rule in rules
    ]
    evaluated = df.withColumn("failed_rules", concat_ws(",", *failed_rules)).drop(
        "cutoffs"
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (col("failed_rules") == "")
    )
