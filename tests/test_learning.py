"""Tests for the ML models, including evaluation on held-out records."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product
from string import ascii_lowercase

import pytest

from tests.comparison import fetch_sql_rows
from tests.helpers import max_output_rows, record, make_payload, rows
from tests.models import (
    EPOCH,
    category_of,
    in_arrival_order,
    parse_json_object,
    load_records,
)
from tests.odd_tables import write_tables
from weirline.jobs.learning import (
    learn_error_groups,
    learn_failure_risk,
    learn_missing_category,
)
from weirline.learning.categories import SMOOTHING, train_categories
from weirline.learning.risk import compute_auc
from weirline.plans.shapes import cut_lineage


def split_at_cutoff(data_dir: str) -> tuple[list, list]:
    records = in_arrival_order(load_records(data_dir))
    start = records[0].arrived_at
    end = records[-1].arrived_at
    train = [rec for rec in records if (rec.arrived_at - start) * 5 < (end - start) * 4]
    return train, records[len(train) :]


def extract_message(rec) -> str | None:
    message = (parse_json_object(rec.record_value) or {}).get("value")
    return message if isinstance(message, str) else None


def pairwise_auc(scores: list) -> float:
    negatives = sorted(row.risk for row in scores if not row.failed)
    positives = [row.risk for row in scores if row.failed]
    u_statistic = (
        sum(
            bisect_left(negatives, risk) + bisect_right(negatives, risk)
            for risk in positives
        )
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


def test_predicts_categories_for_exactly_the_unlabeled_and_held_out_records(
    spark, data_dir
):
    train, held_out = split_at_cutoff(data_dir)
    train_labels = {
        category_of(rec) for rec in train if extract_message(rec) is not None
    } - {None}
    to_score = [rec for rec in train if category_of(rec) is None] + held_out
    messages = {
        (*rec[:2], category_of(rec)): extract_message(rec)
        for rec in to_score
        if extract_message(rec) is not None
    }
    predictions = learn_missing_category(spark, data_dir).collect()
    by_message = {}
    assert Counter(row[:3] for row in predictions) == Counter(messages.keys())
    for row in predictions:
        assert row.predicted_category in train_labels
        assert (
            by_message.setdefault(messages[row[:3]], row.predicted_category)
            == row.predicted_category
        )


@pytest.mark.parametrize(
    "tables, least_accuracy", [("sample_dir", 0.4), ("larger_sample_dir", 0.75)]
)
def test_held_out_category_accuracy(spark, request, tables, least_accuracy):
    labeled = (
        learn_missing_category(spark, request.getfixturevalue(tables))
        .dropna()
        .collect()
    )
    assert (
        sum(row.known_category == row.predicted_category for row in labeled)
        / len(labeled)
        >= least_accuracy
    )


@pytest.mark.parametrize("leading", [2, 100])
def test_predictions_match_brute_force_naive_bayes(spark, leading):
    rng = random.Random(2)
    examples = [
        (rng.sample(ascii_lowercase, 3), f"c{int(rng.paretovariate(0.8))}")
        for _ in range(800)
    ]
    examples += [(["the"], "c1")] * 3_000 + [(["the", "needle"], "rare")] * 2
    class_sizes = Counter(category for _, category in examples)
    counts = Counter((word, category) for words, category in examples for word in words)
    word_totals = Counter(category for _, category in counts.elements())

    def predict(words):
        def score(category):
            likelihoods = (
                (counts[word, category] + SMOOTHING)
                / (word_totals[category] + SMOOTHING * 28)
                for word in words
            )
            return (
                round(math.log(class_sizes[category] * math.prod(likelihoods)), 9),
                category,
            )

        return max(
            (
                category
                for category in class_sizes
                if any(counts[word, category] for word in words)
            ),
            key=score,
        )

    def to_df(pairs):
        messages = [(" ".join(words), label) for words, label in pairs]
        return spark.createDataFrame(messages, "message string, category string")

    to_score = [
        rng.sample(ascii_lowercase, rng.randrange(1, 6)) for _ in range(200)
    ] + [words for words, _ in examples]
    predictions_df = train_categories(to_df(examples), leading).predict(
        to_df((words, predict(words)) for words in to_score)
    )
    label_pairs = rows(predictions_df, "category", "predicted_category")
    assert (
        all(expected == actual for expected, actual in label_pairs)
        and ("rare", "rare") in label_pairs
    )


def create_rare_category_examples(spark, count: int):
    """Create synthetic messages, each with a unique category, a unique word and one word common to all."""
    names = ["".join(letters) for letters in product(ascii_lowercase, repeat=2)][:count]
    return spark.createDataFrame(
        [(f"{name} failed", name) for name in names], "message string, category string"
    )


def test_common_word_does_not_cause_join_explosion(spark, monkeypatch):
    row_counts = []
    examples_df = create_rare_category_examples(spark, 400)

    def cut_lineage_spy(df):
        materialized_df = cut_lineage(df)
        row_counts.append(max_output_rows(df))
        return materialized_df

    monkeypatch.setattr("weirline.learning.categories.cut_lineage", cut_lineage_spy)
    predictions_df = train_categories(examples_df, 2).predict(examples_df)
    assert rows(predictions_df, "message", "predicted_category") == rows(examples_df)
    assert 400 <= max(row_counts) <= 10 * 400


def test_small_tiles_with_empty_shards_preserve_predictions_and_break_ties_by_name(
    spark,
):
    examples_df = create_rare_category_examples(spark, 26)
    test_df = examples_df.union(
        spark.createDataFrame([("failed", "az"), ("unheard", "aa")], examples_df.schema)
    )
    predictions_df = train_categories(examples_df, 2).predict(test_df, tile_words=2)
    assert rows(predictions_df, "message", "predicted_category") == rows(test_df)


def test_every_held_out_record_has_label_and_probability(spark, data_dir):
    failed = set(
        fetch_sql_rows(
            "SELECT partition_id, record_offset FROM call_failures WHERE attempt = 1",
            data_dir,
        )
    )
    scores = learn_failure_risk(spark, data_dir).collect()
    _, held_out = split_at_cutoff(data_dir)
    assert Counter(row[:3] for row in scores) == Counter(
        (*rec[:2], rec[:2] in failed) for rec in held_out
    )
    assert all(0 < row.risk < 1 for row in scores)


@pytest.mark.parametrize(
    "tables, least_auc", [("sample_dir", 0.55), ("larger_sample_dir", 0.68)]
)
def test_held_out_auc(spark, request, tables, least_auc):
    scores_df = learn_failure_risk(spark, request.getfixturevalue(tables))
    auc = pairwise_auc(scores_df.collect())
    assert auc >= least_auc
    assert compute_auc(scores_df).first().auc == pytest.approx(auc, abs=1e-4)


def test_risk_scores_have_no_label_leakage(spark, tmp_path):
    records = [record(n, value=make_payload("ab"[n % 2])) for n in range(51)]

    def predict_risks(failing_offsets):
        failures = [(0, offset, 1, EPOCH, "Busy", None) for offset in failing_offsets]
        data_dir = write_tables(tmp_path, input_records=records, call_failures=failures)
        return rows(learn_failure_risk(spark, data_dir), "record_offset", "risk")

    assert predict_risks(range(0, 40, 2)) == predict_risks(
        [*range(0, 40, 2), *range(41, 51, 2)]
    )


def test_groups_errors_by_root_cause_regardless_of_category(spark, tmp_path):
    # Synthetic failures: each root cause has its own cause header and vocabulary; categories are random.
    root_causes = [
        (b"disk full", ["volume", "quota", "inode", "extent"]),
        (b"login denied", ["password", "token", "badge", "account"]),
        (b"peer timed out", ["socket", "route", "proxy", "packet"]),
    ]
    rng, dead_letters = random.Random(5), []
    for offset in range(300):
        cause, words = root_causes[offset % 3]
        value = make_payload(
            rng.choice("wxyz"),
            f"error {offset}: " + " ".join(rng.sample(words, rng.choice([2, 3]))),
        )
        dead_letters.append(
            (*record(offset, value=value, headers=[("exception cause", cause)]), None)
        )
    grouped = learn_error_groups(
        spark, write_tables(tmp_path, dead_letters=dead_letters)
    ).collect()
    group_ids = {row.group_id for row in grouped}
    assert (
        len({(row.group_id, row.record_offset % 3) for row in grouped})
        == len(group_ids)
        == 3
    )
    assert max(row.category_count for row in grouped) == 4


def test_group_count_matches_root_cause_count(spark, tmp_path):
    # Synthetic failures without cause headers: each root cause has six unique words, plus a few common to all.
    rng, dead_letters = random.Random(6), []
    vocabularies = [
        ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(6)]
        for _ in range(40)
    ]
    for offset in range(1_200):
        words = [
            *rng.sample(vocabularies[offset % 40], 3),
            rng.choice(["failed", "broke", "stalled"]),
            "error",
        ]
        dead_letters.append(
            (*record(offset, value=make_payload("any", " ".join(words))), None)
        )
    grouped = learn_error_groups(
        spark, write_tables(tmp_path, dead_letters=dead_letters)
    ).collect()
    group_ids = {row.group_id for row in grouped}
    assert (
        len({(row.group_id, row.record_offset % 40) for row in grouped})
        == len(group_ids)
        == 40
    )


def test_assigns_each_dead_letter_to_one_group_with_correct_size(spark, data_dir):
    grouped = learn_error_groups(spark, data_dir).collect()
    assert Counter(row[:2] for row in grouped) == Counter(
        {rec[:2] for rec in load_records(data_dir, "dead_letters")}
    )
    sizes = Counter(row.group_id for row in grouped)
    assert len(sizes) > 1 and all(
        row.group_size == sizes[row.group_id] for row in grouped
    )
