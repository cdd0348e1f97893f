"""Test that index search matches a brute-force scan of every document for every benchmark n-gram."""

import random
import re
from collections import Counter

import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    ascii_lower,
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from weirline.llm import queries, queries_sql
from weirline.llm.decontamination import (
    build_index,
    summarize_contamination,
    drop_contaminated,
    search,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
MATCH_COLUMNS = ["doc.doc_id", "item_id", "item_start", "start", "end"]


def extract_terms(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_matches(docs, items, window=10, slop=0) -> Counter:
    def find_match_end(doc_terms, start, phrase):
        remaining_terms = list(phrase)
        for end, term in enumerate(
            doc_terms[start : start + len(phrase) + slop], start + 1
        ):
            if term == remaining_terms[0]:
                remaining_terms.pop(0)
                if not remaining_terms:
                    return end
        return None

    matches, docs = Counter(), [(doc_id, extract_terms(text)) for doc_id, text in docs]
    for item_id, item_text in set(items):
        item_terms = extract_terms(item_text)
        for item_start in range(max(len(item_terms) - window + 1, bool(item_terms))):
            for doc_id, doc_terms in docs:
                for start in (
                    i
                    for i, term in enumerate(doc_terms)
                    if term == item_terms[item_start]
                ):
                    if end := find_match_end(
                        doc_terms, start, item_terms[item_start : item_start + window]
                    ):
                        matches[doc_id, item_id, item_start, start, end] += 1
    return matches


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_matches_over_many_segments_and_blocks(
    spark, folder, slop
):
    rng = random.Random(slop)
    texts = [random_text(rng, rng.randrange(60), vocabulary=5) for _ in range(80)]
    items = [(n, random_text(rng, n % 9, vocabulary=6)) for n in range(20)]
    index = build_index(documents(spark, texts), folder / "index", segment_words=100)
    matches = search(
        index,
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        window=4,
        slop=slop,
        block_bytes=100,
    )
    assert row_multiset(matches, *MATCH_COLUMNS) == brute_force_matches(
        enumerate(texts), items, 4, slop
    )


def test_overlapping_matches_count_once_and_do_not_span_documents(spark, folder):
    texts = ["x A,b-C d; y c d e", "a b", "c", "É é"]
    index = build_index(documents(spark, texts).coalesce(1), folder / "index")
    benchmark = spark.createDataFrame(
        [(10, "a b c d e"), (2, "d y"), (None, "é")], BENCHMARK_SCHEMA
    )
    report = summarize_contamination(index, search(index, benchmark, window=3))
    assert sorted(map(tuple, report.collect())) == [
        (0, 9, 8, [2, 10]),
        (1, 2, 0, []),
        (2, 1, 0, []),
        (3, 2, 1, []),
    ]


def test_edge_case_documents_and_benchmark_items(spark, odd_docs, folder):
    leak = " ".join(edge_case_rows()[4][1].split()[-11:])
    items = [
        (1, leak),
        (1, leak),
        (2, None),
        (3, " ,"),
        (4, "x" * 300_000),
        (5, "x" * 299_999),
        (None, "😀"),
    ]
    benchmark = with_conflicting_columns(spark.createDataFrame(items, BENCHMARK_SCHEMA))
    index = build_index(odd_docs, folder / "index")
    matches = search(index, benchmark)
    assert row_multiset(matches, *MATCH_COLUMNS) == brute_force_matches(
        [row[:2] for row in edge_case_rows()], items
    )
    expected_word_counts = Counter(
        (row[0], len(extract_terms(row[1]))) for row in edge_case_rows()
    )
    assert (
        row_multiset(summarize_contamination(index, matches), "doc_id", "n_words")
        == expected_word_counts
    )
    clean_docs = drop_contaminated(odd_docs, benchmark)
    assert row_multiset(clean_docs) <= row_multiset(odd_docs)
    assert row_multiset(clean_docs, "doc_id") == Counter(
        (doc_id,) for doc_id in [1, 2, 3, 6, 6, None]
    )


def test_empty_corpus_and_empty_benchmark(spark, odd_docs, no_docs, folder):
    benchmark = spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA)
    index = build_index(no_docs, folder / "index")
    assert summarize_contamination(index, search(index, benchmark)).isEmpty()
    assert row_multiset(
        drop_contaminated(odd_docs, benchmark.limit(0))
    ) == row_multiset(odd_docs)
    assert drop_contaminated(documents(spark, [None, ""]), benchmark).count() == 2


def test_job_matches_reference_sql(spark, larger_sample_dir):
    result_df = queries.benchmark_contamination(spark, larger_sample_dir)
    assert_matches_sql(
        result_df, queries_sql.BENCHMARK_CONTAMINATION, larger_sample_dir
    )
