"""Tests for error clustering, batch sizes and poll simulation."""

import random
from collections import Counter

import pytest

from tests.helpers import (
    FileBackedTopic,
    create_records_df,
    record,
    make_payload,
    rows,
    split,
)
from tests.models import (
    expected_cluster_members,
    in_arrival_order,
    parse_json_object,
    load_records,
    expected_polls,
)
from tests.odd_tables import generate_edge_case_records
from weirline.jobs.clusters import buffered_error_clusters, live_buffer_clusters
from weirline.operators.clusters import CLUSTER_KEY, compute_batch_sizes
from weirline.operators.polls import simulate_polls
from weirline.plans.ordering import time_order
from weirline.records import KEY_AND_VALUE, POSITION
from weirline.sources.tables import read_table, stream_table
from weirline.streaming.clusters import BufferedClusterJob, PolledClusterJob

EXAMPLE_RECORDS = [
    record(n, f"k{n}", make_payload(category), arrived=second)
    for n, (category, second) in enumerate(
        [("one", 0), ("two", 1), ("one", 4), ("one", 11)], 1
    )
]


def members_by_position(members: list) -> dict:
    assert len(members) == len({row[:2] for row in members})
    return {row[:2]: (*row[2:7], parse_json_object(row[7])) for row in members}


def test_example_clusters_and_batch_sizes(spark, folder):
    job = FileBackedTopic(folder).run(BufferedClusterJob(folder), EXAMPLE_RECORDS)
    assert set(rows(job.results(), *CLUSTER_KEY, "member_no", "record_key")) == {
        (0, "one", 1, "k1"),
        (0, "one", 2, "k3"),
        (0, "two", 1, "k2"),
        (10_000, "one", 1, "k4"),
    }
    assert rows(job.batch_sizes()) == Counter([(0, 3), (10_000, 1)])
    assert rows(
        compute_batch_sizes(create_records_df(spark, EXAMPLE_RECORDS))
    ) == Counter([(0, 3), (5_000, 0), (10_000, 1)])


def test_full_table_clusters_match_reference_model(spark, data_dir):
    assert members_by_position(
        buffered_error_clusters(spark, data_dir).collect()
    ) == expected_cluster_members(load_records(data_dir))


def test_clusters_span_micro_batches(folder, odd_dir):
    records = in_arrival_order(load_records(odd_dir))
    job = FileBackedTopic(folder).run(BufferedClusterJob(folder), *split(records, 3))
    members = (
        job.results()
        .select(*POSITION, *CLUSTER_KEY, "member_no", "cluster_size", *KEY_AND_VALUE)
        .collect()
    )
    assert members_by_position(members) == expected_cluster_members(records)
    assert len(members) + job.quarantine().count() == len(records)


def test_live_clusters_contain_each_record_once_in_arrival_order(spark, odd_dir):
    actual = members_by_position(live_buffer_clusters(spark, odd_dir).collect())
    records = in_arrival_order(load_records(odd_dir))
    expected = expected_cluster_members(records)
    assert actual.keys() == expected.keys()
    assert all(
        actual[pos][1] == member[1] and actual[pos][4:] == member[4:]
        for pos, member in expected.items()
    )
    assert len({member[0] for member in actual.values()}) == 2

    sizes = Counter(member[:2] for member in actual.values())
    running_counts = Counter()
    for member in (actual[rec[:2]] for rec in records if rec[:2] in actual):
        running_counts[member[:2]] += 1
        assert member[2:4] == (running_counts[member[:2]], sizes[member[:2]])


def test_every_polled_record_is_clustered_or_quarantined(spark, folder, odd_dir):
    job = PolledClusterJob(folder)
    job.run(stream_table(spark, odd_dir, "poll_batches"))
    polled_count = sum(
        len(poll.polled_records)
        for poll in read_table(spark, odd_dir, "poll_batches").collect()
    )
    assert (
        sum(cluster.cluster_size for cluster in job.results().collect())
        + job.quarantine().count()
        == polled_count
    )


@pytest.mark.parametrize(
    "period_ms, limit", [(5_000, 20), (1_000, 7), (250, 1), (5_000, 1_000)]
)
def test_capped_polls_match_reference_queue(spark, period_ms, limit):
    records = generate_edge_case_records(random.Random(4), 400)
    records_df = create_records_df(spark, records)
    polls_df = simulate_polls(records_df, time_order(records_df), period_ms, limit)
    assert rows(polls_df) == Counter(expected_polls(records, period_ms, limit))
