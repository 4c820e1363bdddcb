"""Command-line interface with one subcommand per job, taking its input, output and checkpoint locations."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from inspect import Parameter, signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiltbook.jobs.compaction import compact_archive
from tiltbook.jobs.events import archive_events, refresh_latest
from tiltbook.jobs.feed import (
    backfill_imbalance,
    merge_feed_levels,
    publish_feed,
    triage_frames,
)
from tiltbook.jobs.topic import publish_events, replay_into_history, triage_messages
from tiltbook.plans.catalog import QUERIES
from tiltbook.schemas import TABLES
from tiltbook.session import build_session
from tiltbook.sources.files import Folder
from tiltbook.sources.tables import stream_parquet
from tiltbook.sources.topic import EVENT_SCHEMA, TopicSchemas, stream_kafka
from tiltbook.streaming.books import (
    publish_live_books,
    request_resyncs,
    serve_live_imbalance,
)
from tiltbook.streaming.progress import ProgressLog
from tiltbook.streaming.runner import Runner
from tiltbook.streaming.signals import (
    pass_distinct_books,
    push_changes,
    raise_pressure_alerts,
)
from tiltbook.streaming.topic import forward_to_kafka, land_messages, run_imbalance_job
from tiltbook.streaming.windows import (
    activity_spells,
    minute_bars,
    second_imbalance,
    sliding_imbalance,
)

# Creating this marker file in the checkpoint directory requests a graceful shutdown.
STOP_FILE = "_STOP"
_POLL_SECONDS = 1


@dataclass(frozen=True)
class Job:
    """A job's entry point, input table type and supported options."""

    run: Callable
    reads: str
    options: tuple[str, ...] = ()


def _make_append_job(aggregate: Callable[[DataFrame], DataFrame]) -> Job:
    """Create a job that aggregates book events and appends the result to a table."""

    def run(
        events: DataFrame, output: str, runner: Runner, file_format: str = "parquet"
    ) -> list[StreamingQuery]:
        return [
            runner.to_table(aggregate(events), aggregate.__name__, output, file_format)
        ]

    run.__doc__ = aggregate.__doc__
    return Job(run, "book_events", ("file_format",))


BATCH_JOBS = {
    "publish-feed": Job(publish_feed, "feed_capture", ("schema_id",)),
    "backfill": Job(backfill_imbalance, "feed_capture"),
    "triage-feed": Job(triage_frames, "feed_capture"),
    "merge-levels": Job(merge_feed_levels, "feed_capture"),
    "archive-events": Job(archive_events, "book_events"),
    "refresh-latest": Job(refresh_latest, "book_events", ("ttl_ms",)),
    "publish-events": Job(publish_events, "book_events", ("schema_id",)),
    "triage-topic": Job(triage_messages, "book_messages", ("schemas",)),
    "replay-topic": Job(replay_into_history, "book_messages", ("schemas",)),
    "compact-archive": Job(compact_archive, "archive_lines"),
}
STREAMING_JOBS = {
    "live-books": Job(publish_live_books, "feed_capture", ("schema_id",)),
    "resync-requests": Job(request_resyncs, "feed_capture"),
    "hot-path": Job(serve_live_imbalance, "feed_capture"),
    "land-topic": Job(land_messages, "book_messages"),
    "forward-topic": Job(forward_to_kafka, "book_messages", ("servers",)),
    "imbalance": Job(
        run_imbalance_job, "book_messages", ("schemas", "archive_interval")
    ),
    "windows": _make_append_job(second_imbalance),
    "bars": _make_append_job(minute_bars),
    "sliding": _make_append_job(sliding_imbalance),
    "silences": _make_append_job(activity_spells),
    "distinct-books": Job(pass_distinct_books, "book_events"),
    "changes": Job(push_changes, "book_events"),
    "alerts": Job(raise_pressure_alerts, "book_events", ("threshold", "seconds")),
}


def load_schemas(path: str) -> TopicSchemas:
    """Load a JSON file containing ``writers`` (Avro schemas by ID) and an optional ``reader`` schema."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    writers = {
        int(schema_id): schema for schema_id, schema in config["writers"].items()
    }
    return TopicSchemas(writers, config.get("reader", EVENT_SCHEMA))


def spark_setting(text: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` Spark setting."""
    key, value = text.split("=", 1)
    return key, value


_OPTIONS = {
    "schema_id": (int, "the schema id to frame messages with"),
    "schemas": (
        load_schemas,
        "a JSON file with the Avro schema of each schema id under 'writers'",
    ),
    "file_format": (str, "parquet, or json or csv for a line of text per result"),
    "archive_interval": (
        str,
        "how often a running job adds to the archive, such as '5 minutes'",
    ),
    "ttl_ms": (
        int,
        "expire entries that are this many milliseconds older than the newest, or more",
    ),
    "servers": (str, "the Kafka brokers that hold the topic named by --output"),
    "threshold": (float, "the absolute imbalance from which a book leans to one side"),
    "seconds": (int, "for how many seconds in a row a book must lean"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs."""
    parser = argparse.ArgumentParser(
        prog="tiltbook", description="Order-book jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (BATCH_JOBS | STREAMING_JOBS).items():
        summary = job.run.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--input", required=True, help=f"Parquet with the columns of {job.reads}"
        )
        subparser.add_argument("--output", required=True, help="the folder to write to")
        if name in STREAMING_JOBS:
            subparser.add_argument(
                "--checkpoint", required=True, help="the folder for progress and state"
            )
            subparser.add_argument(
                "--interval", help="keep running at this pace, such as '1 second'"
            )
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="the most input files in one micro-batch",
            )
            if job.reads == "book_messages":
                subparser.add_argument(
                    "--kafka",
                    metavar="SERVERS",
                    help="read --input as a topic on these brokers",
                )
        for option in job.options:
            arg_type, help_text = _OPTIONS[option]
            required = signature(job.run).parameters[option].default is Parameter.empty
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                type=arg_type,
                required=required,
                help=help_text,
            )
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query, and show or store its result."
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=f"one of: {', '.join(QUERIES)}"
    )
    query_parser.add_argument(
        "--input", required=True, help="the folder of the recorded tables"
    )
    query_parser.add_argument(
        "--output",
        help="a new Parquet folder for the result; without it, the first rows are shown",
    )
    for subparser in subparsers.choices.values():
        help_text = (
            "a Spark setting, which wins over this library's own; may be repeated"
        )
        subparser.add_argument(
            "--conf",
            type=spark_setting,
            action="append",
            metavar="KEY=VALUE",
            help=help_text,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job on the cluster configured through ``spark-submit``."""
    arguments = build_parser().parse_args(argv)
    run_job(
        build_session(f"tiltbook {arguments.job}", dict(arguments.conf or ())),
        arguments,
    )


def run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a parsed command in the given session. Streaming jobs print one JSON line per micro-batch."""
    if arguments.job == "query":
        _run_query(spark, arguments)
        return
    job = (BATCH_JOBS | STREAMING_JOBS)[arguments.job]
    options = {
        name: value
        for name in job.options
        if (value := getattr(arguments, name)) is not None
    }
    if arguments.job in BATCH_JOBS:
        job.run(
            spark.read.schema(TABLES[job.reads]).parquet(arguments.input),
            arguments.output,
            **options,
        )
        return
    start_queries = partial(
        job.run, _read_input_stream(spark, job, arguments), arguments.output, **options
    )
    if arguments.interval:
        _monitor_queries(
            spark,
            start_queries(Runner(arguments.checkpoint, arguments.interval)),
            arguments.checkpoint,
        )
    # Drain the backlog even after a stop, so that slower queries write their pending output.
    _print_batch_progress(ProgressLog(start_queries(Runner(arguments.checkpoint))))


def _monitor_queries(
    spark: SparkSession, queries: list[StreamingQuery], checkpoint: str
) -> None:
    """Report progress until a query terminates or the stop file appears, then stop all queries."""
    progress = ProgressLog(queries)
    checkpoint_dir = Folder(spark, checkpoint)
    try:
        while not (
            checkpoint_dir.holds(STOP_FILE)
            or any(query.awaitTermination(_POLL_SECONDS) for query in queries)
        ):
            _print_batch_progress(progress)
    finally:
        for query in queries:
            query.stop()
        _print_batch_progress(progress)


def _print_batch_progress(progress: ProgressLog) -> None:
    for batch in progress.new_batches():
        print(json.dumps(batch), flush=True)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result_df = QUERIES[arguments.name](spark, arguments.input)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=60)


def _read_input_stream(
    spark: SparkSession, job: Job, arguments: argparse.Namespace
) -> DataFrame:
    if getattr(arguments, "kafka", None):
        return stream_kafka(spark, arguments.kafka, arguments.input)
    return stream_parquet(
        spark, arguments.input, TABLES[job.reads], arguments.files_per_batch
    )
