"""Test SimHash fingerprints against a reference, and near-duplicate groups against an all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import ascii_lower, row_multiset, documents, split_words
from weirline.llm import corpus, queries
from weirline.llm.components import connected_components
from weirline.llm.corpus import read_corpus_table
from weirline.llm.hamming_trie import Tries
from weirline.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    link_fingerprints,
    near_duplicate_groups,
)


def fingerprint_of(text) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(keys: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the lowest index in each key's connected component, using all-pairs Hamming distances."""
    adjacency = np.bitwise_count(keys[:, None] ^ keys) <= max_distance
    labels = np.arange(len(keys))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(keys)).min(
            axis=1, initial=len(keys)
        ),
        labels,
    ):
        labels = next_labels
    return labels


def reference_simhash_groups(docs) -> list[tuple]:
    """Return (doc_id, fingerprint, lowest doc_id in the group) for each row."""
    rows = sorted(docs.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0))
    keys = np.array([fingerprint_of(row.text) for row in rows], np.uint64)
    roots = brute_force_components(keys, 4)
    return [
        (row.doc_id, int(key), rows[root].doc_id)
        for row, key, root in zip(rows, keys, roots)
    ]


def random_nearby_keys(count: int, seed: int) -> np.ndarray:
    """Generate distinct keys by flipping a few bits of earlier keys, favouring the first to form a dense cluster."""
    rng = random.Random(seed)
    keys = [rng.getrandbits(64), 0, 2**64 - 1]
    while len(keys) < count:
        base_key = rng.choice([keys[0], rng.choice(keys)])
        keys.append(
            base_key
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 8)))
        )
    return np.unique(np.array(keys, np.uint64))


def test_fingerprints_handle_short_texts_ties_and_mixed_case(spark):
    texts = ["a", "A b  c", "a b c d", "a\tb\nc d e", "É é", "a a a a a a b", None]
    actual = dict(
        compute_fingerprints(documents(spark, texts))
        .select("doc.doc_id", "fingerprint")
        .collect()
    )
    assert [actual[n] % 2**64 for n in range(len(texts))] == list(
        map(fingerprint_of, texts)
    )


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_trie_join_matches_brute_force_components(distance):
    first_keys = random_nearby_keys(900, 1)
    second_keys = random_nearby_keys(300, 2)
    tries = Tries(
        np.repeat([5, 6], [len(first_keys), len(second_keys)]),
        np.concatenate((first_keys, second_keys)),
    )
    expected = [
        *brute_force_components(first_keys, distance),
        *(brute_force_components(second_keys, distance) + len(first_keys)),
    ]
    assert tries.link(distance).tolist() == expected


@pytest.mark.parametrize("subtrie_keys", [40, 4096])
def test_splitting_oversized_subtrie_preserves_components(spark, subtrie_keys):
    keys = np.sort(random_nearby_keys(800, 3).view(np.int64))
    fingerprints_df = spark.createDataFrame(
        [(key,) for key in keys.tolist()], "fingerprint bigint"
    )
    roots = dict(
        connected_components(
            link_fingerprints(fingerprints_df, 4, subtrie_keys)
        ).collect()
    )
    assert [roots.get(key, key) for key in keys.tolist()] == keys[
        brute_force_components(keys.view(np.uint64), 4)
    ].tolist()


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_connected_components_of_long_path_and_star_graph(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    path = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((5000, n) for n in range(1000, 1500)),
        (7000, 7000),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "left bigint, right bigint")
    ).collect()
    assert sorted(roots) == [
        *((n, 0) for n in range(1, 200)),
        *((n, 1000) for n in [*range(1001, 1500), 5000]),
    ]


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_edge_case_and_empty_tables_match_reference(request, table):
    docs = request.getfixturevalue(table)
    actual = [
        (r.doc.doc_id, r.fingerprint % 2**64, r.leader.doc_id)
        for r in near_duplicate_groups(docs).collect()
    ]
    assert Counter(actual) == Counter(reference_simhash_groups(docs))


def test_deduplication_keeps_one_unchanged_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert row_multiset(deduplicated_df) <= row_multiset(odd_docs)
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in [1, 4, 5, 6, 6, None, -7, 2**40]
    )


def test_near_duplicates_job_matches_reference(spark, larger_sample_dir):
    expected = reference_simhash_groups(
        read_corpus_table(spark, larger_sample_dir, "documents")
    )
    actual = row_multiset(queries.near_duplicates(spark, larger_sample_dir))
    assert actual == Counter(
        (doc_id, f"{key:016x}", min_doc_id) for doc_id, key, min_doc_id in expected
    )
