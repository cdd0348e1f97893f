"""Test the command-line interface."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tests.helpers import FileBackedTopic, record, make_payload, rows
from weirline import cli
from weirline.streaming.job import StreamJob
from weirline.streaming.stores import StoreJob


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def double(key, value):
    return str(2 * int(value))


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.available_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_output_and_refuses_to_overwrite(spark, sample_dir, tmp_path):
    command = ["run", "topic_listing", sample_dir, "--output", str(tmp_path / "topics")]
    cli.main(command)
    assert spark.read.parquet(command[-1]).count() > 0
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(command)


def test_missing_table_raises_instead_of_reading_empty_stream(tmp_path):
    with pytest.raises(FileNotFoundError):
        cli.main(["run", "cluster_sizes", str(tmp_path)])


def test_stream_resumes_from_checkpoint(folder):
    topic = FileBackedTopic(folder)
    for offset, second in enumerate([100, 109]):
        topic.deliver([record(offset, value=make_payload("one"), at=second)])
        cli.main(["stream", "suppressed-counts", str(topic.path), folder.uri])
    assert rows(StreamJob(folder).results(), "window_start_ms", "cnt") == {
        (100_000, 1): 1
    }


def test_stream_routes_with_named_function_and_exits_on_fatal_error(folder):
    topic = FileBackedTopic(folder)
    command = ["stream", "routing", str(topic.path), folder.uri]
    with pytest.raises(SystemExit, match="--call"):
        cli.main(command)

    command += [
        "--call",
        "tests.test_cli:double",
        "--recoverable",
        "builtins:ValueError",
    ]
    topic.deliver([record(0, value="21"), record(1, value="text")])
    cli.main(command)
    topic.deliver([record(2, value=None)])
    with pytest.raises(SystemExit, match="offset 2: <TypeError>"):
        cli.main([*command, "--every-ms", "100"])
    routed = rows(StreamJob(folder).results(), "topic", "record_value")
    assert routed == Counter([("success", "42"), ("myErrorTopic", "text")])


def test_recovery_exits_on_stopped_partition_and_resumes_on_next_run(folder):
    topic = FileBackedTopic(folder)
    topic.deliver([record(0, "a", "text"), record(1, "b", "21")])
    command = [
        "stream",
        "recovery",
        str(topic.path),
        folder.uri,
        "--call",
        "tests.test_cli:double",
    ]
    with pytest.raises(SystemExit, match="offset 0: <ValueError>"):
        cli.main(command)
    cli.main([*command, "--recoverable", "builtins:ValueError"])
    assert rows(StoreJob(folder).results(), "store_key", "store_value") == {
        ("na", "ntext"): 1
    }
