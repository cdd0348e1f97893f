"""Test that winnowing-based line deduplication matches a brute-force search over all runs of lines."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import xxhash64

from tests.comparison import assert_matches_sql
from tests.llm.corpora import row_multiset, documents, split_words
from weirline.llm import queries, queries_sql
from weirline.llm.line_dedup import remove_repeated_runs, winnow

RESULT_COLUMNS = ["doc_id", "text", "n_lines_removed", "n_runs_removed"]


def reference_line_dedup(docs, min_run) -> Counter:
    rows = docs.orderBy("doc_id", xxhash64("text")).select("doc_id", "text").collect()
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(map(tuple, rows)):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        spans = combinations(range(len(nonblank_indices) + 1), 2)
        for run_indices in (
            nonblank_indices[start:end]
            for start, end in spans
            if end - start >= min_run
        ):
            run = tuple(lines[i] for i in run_indices)
            if run in seen:
                removed_indices.update(range(run_indices[0], run_indices[-1] + 1))
            seen.add(run)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(removed_indices),
            sum(i - 1 not in removed_indices for i in removed_indices),
        )
    return Counter(results[tuple(row)] for row in rows)


def test_removes_one_and_two_line_duplicates_from_texts_of_any_length(spark):
    docs = documents(
        spark, ["a", "a", "b\nc", "x\nb\n\nc\ny", "z\na\nw\nz", "c\n\nb\nv"]
    )
    assert sorted(row_multiset(remove_repeated_runs(docs), *RESULT_COLUMNS)) == [
        (0, "a", 0, 0),
        (1, "", 1, 1),
        (2, "b\nc", 0, 0),
        (3, "x\ny", 3, 1),
        (4, "z\nw", 2, 2),
        (5, "\nv", 2, 2),
    ]


def test_keeps_first_occurrence_and_duplicates_shorter_than_min_run(spark):
    docs = documents(
        spark, ["a\nb\nc\nd", "x\n\nb\n \nc\nd\n\ny", "a\nb\nz", "q\nq\nq\nq"]
    )
    assert sorted(
        row_multiset(remove_repeated_runs(docs, min_run=3), *RESULT_COLUMNS, "n_lines")
    ) == [
        (0, "a\nb\nc\nd", 0, 0, 4),
        (1, "x\n\n\ny", 4, 1, 8),
        (2, "a\nb\nz", 0, 0, 3),
        (3, "q", 3, 1, 4),
    ]


@pytest.mark.parametrize("min_run", [1, 2, 3, 6])
def test_line_dedup_matches_brute_force(spark, min_run):
    rng = random.Random(min_run)
    docs = documents(
        spark,
        [
            "\n".join(rng.choices([*"abcde", "", " "], k=rng.randrange(40)))
            for _ in range(150)
        ],
    )
    assert row_multiset(
        remove_repeated_runs(docs, min_run), *RESULT_COLUMNS
    ) == reference_line_dedup(docs, min_run)


def test_only_window_minima_are_selected(spark):
    n_selected = winnow(documents(spark, ["\n".join(map(str, range(5000)))]), 9).count()
    assert n_selected == pytest.approx(5000 * 2 / (9 + 1), rel=0.1)


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_edge_case_and_empty_tables(request, table):
    docs = request.getfixturevalue(table)
    result_df = remove_repeated_runs(docs)
    assert row_multiset(result_df, *RESULT_COLUMNS) == reference_line_dedup(docs, 1)
    assert row_multiset(
        remove_repeated_runs(docs, min_run=3), *RESULT_COLUMNS
    ) == reference_line_dedup(docs, 3)
    assert row_multiset(result_df, "lang", "lines", "spans", "row") == row_multiset(
        docs, "lang", "lines", "spans", "row"
    )


def test_job_matches_reference_sql(spark, larger_sample_dir):
    result_df = queries.deduplicated_lines(spark, larger_sample_dir)
    assert_matches_sql(result_df, queries_sql.DEDUPLICATED_LINES, larger_sample_dir)
