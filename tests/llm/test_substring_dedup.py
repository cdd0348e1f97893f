"""Test the index's matching statistics and substring deduplication against brute-force references."""

import hashlib
import random
import re
from collections import Counter
from itertools import compress
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import row_multiset, documents, random_text
from weirline.llm import queries
from weirline.llm.arrays import TextBuffer
from weirline.llm.corpus import read_corpus_table
from weirline.llm.run_length_index import RunLengthIndex
from weirline.llm.substring_dedup import remove_repeats


def reference_substring_dedup(docs, min_length) -> list[tuple]:
    """Return (doc_id, byte count, removed byte count, removed spans, remaining bytes) for each row."""
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in docs.select("doc_id", "text").collect()
    ]
    substring_counts = Counter(
        text[start : start + min_length]
        for _, text in texts
        for start in range(len(text) - min_length + 1)
    )
    results = []
    for doc_id, text in texts:
        keep_mask = bytearray(b"\1" * len(text))
        for start in range(len(text) - min_length + 1):
            if substring_counts[text[start : start + min_length]] > 1:
                keep_mask[start : start + min_length] = bytes(min_length)
        spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        results.append(
            (
                doc_id,
                len(text),
                keep_mask.count(0),
                spans,
                bytes(compress(text, keep_mask)),
            )
        )
    return results


def assert_matches_reference(docs, min_length, **options):
    rows = remove_repeats(docs, min_length, **options).collect()
    actual = [
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            tuple(map(tuple, r.removed_spans)),
            bytes(r.kept_bytes),
        )
        for r in rows
    ]
    assert Counter(actual) == Counter(reference_substring_dedup(docs, min_length))


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.text("ab \0é", max_size=25), st.sampled_from([1, 1, 1, 3])),
        min_size=1,
        max_size=6,
    )
)
def test_matching_statistics_equal_longest_common_prefix_with_another_suffix(entries):
    texts, copy_counts = zip(*entries)
    suffixes = [
        (text.encode()[start:], n)
        for text, n in entries
        for start in range(len(text.encode()) + 1)
    ]
    expected = [
        max(
            [
                0,
                *(
                    len(commonprefix([suffix, other]))
                    for j, (other, _) in enumerate(suffixes)
                    if i != j or n > 1
                ),
            ]
        )
        for i, (suffix, n) in enumerate(suffixes)
    ]
    assert (
        RunLengthIndex(TextBuffer(pa.array(texts)), np.array(copy_counts))
        .matching_statistics()
        .tolist()
        == expected
    )


def test_index_size_does_not_grow_with_duplicate_texts():
    text = random_text(random.Random(1), 60)
    single_index = RunLengthIndex(TextBuffer(pa.array([text])), np.array([1]))
    duplicated_index = RunLengthIndex(
        TextBuffer(pa.array([text] * 50)), np.full(50, 10**9)
    )
    assert (
        len(duplicated_index.run_symbols)
        == len(duplicated_index.first_samples)
        == len(single_index.run_symbols)
    )


def test_repeat_must_reach_min_length_within_one_document(spark):
    shared_text = random_text(random.Random(1), 50)[:200]
    near_match = random_text(random.Random(2), 50)[:200]
    docs = documents(
        spark,
        [
            f"<{shared_text}>",
            f"({shared_text})",
            near_match,
            f"{near_match[:199]}!",
            near_match[:100],
            near_match[100:],
        ],
    )
    changed_df = (
        remove_repeats(docs)
        .filter("n_removed > 0")
        .selectExpr("doc_id", "string(kept_bytes)")
    )
    assert row_multiset(changed_df) == {(0, "<>"): 1, (1, "()"): 1}


@pytest.mark.parametrize(
    ("length", "anchor_phrases"), [(5, 2048), (16, 2), (200, 2048), (200, 3)]
)
def test_edited_copies_and_periodic_text_match_reference(spark, length, anchor_phrases):
    rng = random.Random(length)
    passages = ["".join(rng.choices("abcdeéè ", k=3 * length)) for _ in range(5)] + [
        "é" * length,
        "abc" * length,
    ]

    def random_excerpt():
        passage = rng.choice(passages)
        return passage[rng.randrange(length) : -rng.randrange(1, length)] + "".join(
            rng.choices("xyzéè", k=3)
        )

    docs = documents(
        spark,
        ["".join(random_excerpt() for _ in range(rng.randrange(4))) for _ in range(40)],
    )
    assert_matches_reference(docs, length, anchor_phrases=anchor_phrases)


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_edge_case_and_empty_tables_match_reference(request, table):
    assert_matches_reference(request.getfixturevalue(table), 200)


def test_repeated_substrings_job_matches_reference(spark, sample_dir):
    expected = reference_substring_dedup(
        read_corpus_table(spark, sample_dir, "documents"), 200
    )
    expected_rows = [
        (*id_and_sizes, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *id_and_sizes, spans, kept_bytes in expected
    ]
    assert row_multiset(queries.repeated_substrings(spark, sample_dir)) == Counter(
        expected_rows
    )
