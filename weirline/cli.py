"""Run a built-in job on recorded tables, or run a streaming job on a topic."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from weirline import jobs
from weirline.operators.calls import make_python_call
from weirline.operators.routing import raise_if_stopped
from weirline.records import RECORD_SCHEMA
from weirline.session import build_session, get_shuffle_partitions
from weirline.sources.folders import Folder
from weirline.sources.tables import micro_batch_bytes
from weirline.sources.topics import KafkaTopics
from weirline.stops import StoppedAtRecord, reporting_stops
from weirline.streaming import clusters, routing, stores, timers, topics, windows

# Maximum records per shuffle partition in each micro-batch when consuming a Kafka backlog.
BATCH_RECORDS_PER_TASK = 1_000_000

STREAM_JOBS = {
    "suppressed-counts": windows.SuppressedCountJob,
    "closed-counts": windows.ClosedWindowJob,
    "watermark-counts": windows.WatermarkCountJob,
    "clusters": clusters.BufferedClusterJob,
    "live-clusters": clusters.LiveClusterJob,
    "tickets": timers.TicketJob,
    "silences": timers.SilenceJob,
    "rekey": topics.RekeyJob,
    "counter": stores.CounterJob,
    "latest-values": stores.LatestValueJob,
}
APPLICATION_CALL_JOBS = {
    "routing": routing.RoutingJob,
    "recovery": stores.RecoveryJob,
    "error-store": stores.ErrorStoreJob,
}


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in ``weirline.jobs`` that take ``spark`` and ``sf_dir`` and return a DataFrame."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            is_job = (
                list(signature.parameters)[:2] == ["spark", "sf_dir"]
                and signature.return_annotation is DataFrame
            )
            if is_job and not name.startswith("_"):
                jobs_by_name[name] = function
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. If a job stops at a record, exit with that record's position."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("weirline").setLevel(logging.INFO)
    try:
        options.command(options)
    except StoppedAtRecord as exc:
        raise SystemExit(str(exc)) from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="weirline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "list", help="name every ready-made job and what it does"
    ).set_defaults(command=_list)

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job on recorded tables"
    )
    run_parser.add_argument("job", choices=available_jobs(), metavar="job")
    run_parser.add_argument("tables", help="the folder that holds the Parquet tables")
    run_parser.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    run_parser.set_defaults(command=_run)

    stream_parser = subparsers.add_parser(
        "stream", help="run a stream job on a topic, from where it last stopped"
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS | APPLICATION_CALL_JOBS)
    stream_parser.add_argument(
        "topic",
        help="a folder that receives Parquet files of records, or a topic on --servers",
    )
    stream_parser.add_argument(
        "folder", help="where the job keeps its position, state and results"
    )
    stream_parser.add_argument("--servers", help="the addresses of a broker")
    stream_parser.add_argument(
        "--every-ms",
        type=int,
        help="keep running with this batch period; without it, catch up once",
    )
    stream_parser.add_argument(
        "--call", type=pkgutil.resolve_name, help="module:function of a key and a value"
    )
    stream_parser.add_argument(
        "--recoverable",
        type=pkgutil.resolve_name,
        nargs="+",
        default=[],
        help="module:Exception",
    )
    stream_parser.set_defaults(command=_stream)

    for subparser in (run_parser, stream_parser):
        subparser.add_argument(
            "--master", help="a Spark master URL; leave it out under spark-submit"
        )
    return parser


def _list(_options: argparse.Namespace) -> None:
    for name, job in available_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    result = available_jobs()[options.job](
        build_session(options.master), options.tables
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=80)


def _stream(options: argparse.Namespace) -> None:
    if (options.job in APPLICATION_CALL_JOBS) != (options.call is not None):
        raise SystemExit(
            f"--call is needed for exactly these jobs: {', '.join(APPLICATION_CALL_JOBS)}"
        )
    spark = build_session(options.master)
    folder = Folder(spark, options.folder)
    if options.call:
        job = APPLICATION_CALL_JOBS[options.job](
            folder, make_python_call(options.call, options.recoverable)
        )
    else:
        job = STREAM_JOBS[options.job](folder)

    if options.servers:
        kafka_options = {
            "maxOffsetsPerTrigger": str(
                BATCH_RECORDS_PER_TASK * get_shuffle_partitions(spark)
            )
        }
        records = KafkaTopics(spark, options.servers, kafka_options).subscribe(
            [options.topic], options.job
        )
    else:
        reader = spark.readStream.schema(RECORD_SCHEMA).option(
            "maxBytesPerTrigger", micro_batch_bytes(spark)
        )
        records = reader.parquet(options.topic)

    if options.every_ms is None:
        job.run(records)
        if isinstance(job, stores.RecoveryJob) and job.next_batch():
            raise_if_stopped(job.stops())
    else:
        with reporting_stops():
            job.start(records, options.every_ms).awaitTermination()
