"""Streaming jobs that consume topic messages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from tiltbook.execution import run_concurrently
from tiltbook.functions.clock import day_label, hour_label
from tiltbook.functions.formats import format_log_line
from tiltbook.operators.events import EVENT_FIELDS
from tiltbook.operators.imbalance import compute_event_measures, with_measures
from tiltbook.schemas import MEASURE_COLUMNS, MESSAGE_POSITION_COLUMNS, WINDOWS
from tiltbook.sources.archive import write_csv_archive
from tiltbook.sources.latest import LatestTable
from tiltbook.sources.sinks import append_new_rows, deliver_batch
from tiltbook.sources.tables import stream_parquet
from tiltbook.sources.topic import (
    CURRENT_SCHEMAS,
    TopicSchemas,
    decode_messages,
    validate_messages,
    write_kafka,
)
from tiltbook.streaming.runner import Runner
from tiltbook.streaming.windows import aggregate_closed_windows, is_valid_event_time


def aggregate_message_windows(
    messages: DataFrame, schemas: TopicSchemas = CURRENT_SCHEMAS
) -> DataFrame:
    """Aggregate a message stream into closed one-second windows, skipping malformed messages."""
    return aggregate_closed_windows(
        compute_event_measures(
            decode_messages(messages, schemas), MESSAGE_POSITION_COLUMNS
        ),
        MESSAGE_POSITION_COLUMNS,
    )


def run_imbalance_job(
    messages: DataFrame,
    output: str,
    runner: Runner,
    schemas: TopicSchemas = CURRENT_SCHEMAS,
    archive_interval: str = "5 minutes",
) -> list[StreamingQuery]:
    """Run the main job, writing each closed window to the ``log``, the ``latest`` table and the CSV ``archive``.

    Decoding is expensive, so one query does it once and stages the result in the narrow ``screened`` table.
    A second aggregates that into ``windows``, which a third serves. Separate queries write the archive and
    ``dead_letters``, triggering only every ``archive_interval`` to avoid small files.
    """
    spark = messages.sparkSession
    is_rejected = col("reason").isNotNull()
    book_columns = [*MESSAGE_POSITION_COLUMNS, *EVENT_FIELDS, *MEASURE_COLUMNS]
    dead_letter_columns = {
        name: when(is_rejected, col(name))
        for name in ("received_at", "msg_key", "msg_value")
    }
    validated = (
        with_measures(validate_messages(messages, schemas))
        .withColumn(
            "reason", coalesce("reason", when(~is_valid_event_time(), "bad_time"))
        )
        .withColumns(
            dead_letter_columns | {"kind": when(is_rejected, "dead").otherwise("book")}
        )
        .select(*book_columns, *dead_letter_columns, "reason", "kind")
    )
    latest_table = LatestTable(spark, f"{output}/latest")

    def write_dead_letters(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            deliver_batch(batch.distinct(), f"{output}/dead_letters", batch_id)

    def serve_windows(windows: DataFrame, batch_id: int) -> None:
        write_log = partial(
            deliver_batch,
            windows.select(format_log_line()),
            f"{output}/log",
            batch_id,
            "text",
        )
        run_concurrently(spark, write_log, partial(latest_table.upsert, windows))

    def archive_windows(windows: DataFrame, batch_id: int) -> None:
        write_csv_archive(windows, f"{output}/archive", batch_id)

    def start_decoding(runner: Runner) -> list[StreamingQuery]:
        return [runner.hand_over(validated, "decoding", f"{output}/screened", "kind")]

    def start_windowing(runner: Runner) -> list[StreamingQuery]:
        decoded = stream_parquet(spark, f"{output}/screened", validated.schema)
        windows = aggregate_closed_windows(
            decoded.filter(col("kind") == "book").select(*book_columns),
            MESSAGE_POSITION_COLUMNS,
        )
        with_day = windows.withColumn("day", day_label("window_start"))
        rejected = decoded.filter(col("kind") == "dead").select(
            *MESSAGE_POSITION_COLUMNS, *dead_letter_columns, "reason"
        )
        return [
            runner.hand_over(with_day, "windows", f"{output}/windows", "day"),
            runner.slowed_to(archive_interval).each_batch(
                rejected, "quarantine", write_dead_letters, [f"{output}/dead_letters"]
            ),
        ]

    def start_sinks(runner: Runner) -> list[StreamingQuery]:
        windows = stream_parquet(
            spark, f"{output}/windows", f"{WINDOWS}, day string"
        ).drop("day")
        return [
            runner.each_batch(windows, "serving", serve_windows, [f"{output}/log"]),
            runner.slowed_to(archive_interval).each_batch(
                windows, "archiving", archive_windows
            ),
        ]

    return runner.chain(start_decoding, start_windowing, start_sinks)


def land_messages(
    messages: DataFrame, output: str, runner: Runner
) -> list[StreamingQuery]:
    """Copy messages unchanged into the ``raw`` table for replay, deduplicated by partition and offset.

    Duplicates are detected against the table itself, so no streaming state grows with the topic.
    """

    def append_raw_messages(batch: DataFrame, _: int) -> None:
        with_hour = batch.distinct().withColumn(
            "received_hour", hour_label(unix_millis("received_at"))
        )
        append_new_rows(
            with_hour.hint("rebalance", "received_hour"),
            f"{output}/raw",
            MESSAGE_POSITION_COLUMNS,
            "received_hour",
        )

    return [runner.each_batch(messages, "landing", append_raw_messages)]


def forward_to_kafka(
    messages: DataFrame, topic: str, runner: Runner, servers: str
) -> list[StreamingQuery]:
    """Publish a table of messages to a Kafka topic, in order and with at-least-once delivery."""
    return [
        runner.each_batch(
            messages, "forwarding", lambda batch, _: write_kafka(batch, servers, topic)
        )
    ]
