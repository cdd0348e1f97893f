"""Deduplicate runs of lines across the corpus using winnowing (Schleimer et al., 2003), keeping the first occurrence.

The minimum of every ``window`` consecutive line hashes is a fingerprint. Identical runs of that length select
the same line, so no duplicate is missed. Positions that share a fingerprint are then extended left and right.
They are grouped by each extension rather than compared pairwise, so the cost stays linear even for a line that
appears in a third of all documents. A shorter run may contain no fingerprint, so a second pass looks for those
starting at every line, in texts of any length. Lines are compared by 64-bit hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_prepend,
    array_size,
    coalesce,
    col,
    count,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from weirline.llm.corpus import (
    WORD_PATTERN,
    document_key,
    merge_spans,
    pack_row,
    stored,
    unpack_row,
    text_or_empty,
)
from weirline.plans.joins import join_summaries
from weirline.plans.shapes import cut_lineage, with_column_computed_once
from weirline.sources.folders import Folder, scratch_folder

WINDOW = 3


def _min_hash_index(window: Column) -> Column:
    """Return the zero-based index of the minimum hash, taking the first on ties."""
    return array_position(window, array_min(window)).cast("int") - 1


def _hash_lines_with_words(docs: DataFrame) -> DataFrame:
    """Return each ``doc`` with ``worded``: the ``hash`` and ``line`` number of every line that contains a word."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return when(
            line.rlike(WORD_PATTERN),
            struct(xxhash64(line).alias("hash"), line_number.alias("line")),
        )

    df = docs.select(document_key(), text_or_empty().alias("text"))
    return with_column_computed_once(
        df, "worded", array_compact(transform(split("text", "\n"), hash_line))
    )


def winnow(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return one row per line selected by winnowing, with its ``doc``, ``fingerprint`` and context.

    The context is up to ``window - 1`` lines on either side, given as ``hashes`` and line numbers (``lines``).
    ``centre`` is the index of the selected line in both arrays.
    """
    df = _hash_lines_with_words(docs).filter(size("worded") >= window)
    starts = sequence(lit(0), size("worded") - window)
    min_indices = transform(
        starts,
        lambda start: start
        + _min_hash_index(F.slice("worded", start + 1, window)["hash"]),
    )

    def get_context(index: Column) -> Column:
        centre = least(index, lit(window - 1))
        context = F.slice("worded", index - centre + 1, centre + window)
        return struct(
            context["hash"].alias("hashes"),
            context["line"].alias("lines"),
            centre.alias("centre"),
        )

    selected = df.select(
        "doc", inline(transform(array_distinct(min_indices), get_context))
    )
    return selected.withColumn("fingerprint", col("hashes")[col("centre")])


def _expand_to_window_runs(positions: DataFrame, window: int) -> DataFrame:
    """Expand each fingerprint into every ``run`` of ``window`` lines that selects it."""
    offset = col("first")
    expanded = positions.withColumn(
        "first", explode(sequence(lit(0), size("hashes") - window))
    )
    expanded = expanded.withColumn("run", F.slice("hashes", offset + 1, window))
    first_line = col("lines")[offset]
    last_line = col("lines")[offset + window - 1]
    span = struct("doc", first_line.alias("start"), (last_line + 1).alias("end"))
    return expanded.filter(
        offset + _min_hash_index(col("run")) == col("centre")
    ).select("run", span.alias("place"))


def _fingerprint_all_lines(docs: DataFrame) -> DataFrame:
    """Fingerprint each line containing a word, with the ``hashes`` and ``lines`` of the longest short run it starts."""

    def fingerprint_line(line: Column, index: Column) -> Column:
        run = F.slice("worded", index + 1, WINDOW - 1)
        return struct(
            line["hash"].alias("fingerprint"),
            run["hash"].alias("hashes"),
            run["line"].alias("lines"),
        )

    return _hash_lines_with_words(docs).select(
        "doc", inline(transform("worded", fingerprint_line))
    )


def _expand_to_short_runs(positions: DataFrame, min_run: int) -> DataFrame:
    """Expand each position into every ``run`` of ``min_run`` to ``WINDOW - 1`` lines that starts there."""
    length = col("length")
    expanded = positions.withColumn(
        "length", explode(lit(list(range(min_run, WINDOW))))
    )
    span = struct(
        "doc",
        col("lines")[0].alias("start"),
        (get("lines", length - 1) + 1).alias("end"),
    )
    run = F.slice("hashes", 1, length)
    return expanded.filter(length <= size("hashes")).select(
        run.alias("run"), span.alias("place")
    )


def _filter_repeated_fingerprints(positions: DataFrame, folder: Folder) -> DataFrame:
    """Keep the positions whose fingerprint occurs more than once."""
    positions = stored(positions, folder / "positions")
    repeated = stored(
        positions.groupBy("fingerprint").count().filter(col("count") > 1),
        folder / "shared",
    )
    return join_summaries(positions, repeated, ["fingerprint"], "count")


def find_repeated_runs(docs: DataFrame, min_run: int = 1) -> DataFrame:
    """Return the line spans to remove, in ``merge_spans`` format, for the documents that have any."""
    if min_run < 1:
        raise ValueError("min_run must be positive")
    with scratch_folder(docs.sparkSession, "winnowing") as scratch:
        window = max(min_run, WINDOW)
        runs = _expand_to_window_runs(
            _filter_repeated_fingerprints(winnow(docs, window), scratch / "long"),
            window,
        )
        if min_run < WINDOW:
            runs = runs.unionByName(
                _expand_to_short_runs(
                    _filter_repeated_fingerprints(
                        _fingerprint_all_lines(docs), scratch / "short"
                    ),
                    min_run,
                )
            )
        runs = stored(runs, scratch / "runs")
        run_stats = runs.groupBy("run").agg(
            F.min("place").alias("earliest"), count("*").alias("places")
        )
        repeated = stored(run_stats.filter(col("places") > 1), scratch / "repeated")
        duplicates = join_summaries(runs, repeated, ["run"], "places").filter(
            col("place") > col("earliest")
        )
        return cut_lineage(merge_spans(duplicates.select("place.*")))


def remove_repeated_runs(docs: DataFrame, min_run: int = 1) -> DataFrame:
    """Remove duplicate runs of at least ``min_run`` lines (any length by default), keeping the first occurrence.

    Occurrences are ordered by ``doc_id`` (nulls first), then text hash, then line number. Rows with the same id
    and text count as one document and get the same result. Lines are split on line feeds. Lines without a word
    neither count toward a run nor break it, and are removed only when inside a removed run.

    Replaces ``text``, preserving nulls, and adds ``n_lines``, ``n_lines_removed`` and ``n_runs_removed``.
    """
    df = pack_row(docs, document_key()).join(
        find_repeated_runs(docs, min_run), "doc", "left"
    )
    df = with_column_computed_once(df, "lines", split("row.text", "\n"))
    starts = array_prepend(col("spans.end"), 0)
    ends = array_append(col("spans.start"), size("lines"))
    retained_lines = flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice("lines", start + 1, end - start)
        )
    )
    return unpack_row(
        df,
        text=coalesce(array_join(retained_lines, "\n"), "row.text"),
        n_lines=when(col("row.text") != "", size("lines")).otherwise(0).cast("bigint"),
        n_lines_removed=coalesce("covered", lit(0)),
        n_runs_removed=coalesce(array_size("spans"), lit(0)).cast("bigint"),
    )
