"""Batch and streaming queries over the captured JSON feed."""

from pyspark.sql import DataFrame, SparkSession

from tiltbook.execution import new_work_dir
from tiltbook.jobs.feed import (
    PUBLISHED_MESSAGES_SCHEMA,
    backfill_imbalance,
    publish_feed,
)
from tiltbook.operators.slicing import split_at_median
from tiltbook.schemas import WINDOW_COLUMNS
from tiltbook.sources.feed import read_diffs, read_snapshots, rejected_frames
from tiltbook.sources.history import read_hourly_table
from tiltbook.sources.latest import LatestTable
from tiltbook.sources.tables import (
    append_and_stream,
    read_table,
    read_or_empty,
    stream_table,
)
from tiltbook.sources.topic import (
    RECORD_COLUMNS,
    decode_messages,
    printable_message_columns,
)
from tiltbook.streaming.books import (
    RESYNC_REQUESTS_SCHEMA,
    publish_live_books,
    request_resyncs,
    serve_live_imbalance,
)
from tiltbook.streaming.runner import Runner


def read_depth_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed diff frames into a typed table."""
    return read_diffs(read_table(spark, data_dir, "feed_capture")).drop("received_at")


def read_depth_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each session's initial snapshot into a typed table."""
    return read_snapshots(read_table(spark, data_dir, "feed_capture")).drop(
        "received_at"
    )


def feed_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected feed frames with their payload and rejection reason."""
    return rejected_frames(read_table(spark, data_dir, "feed_capture")).drop(
        "received_at"
    )


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every book from the captured feed and return the published binary messages."""
    work_dir = new_work_dir(spark, "feed-to-topic")
    publish_feed(read_table(spark, data_dir, "feed_capture"), work_dir)
    messages_df = read_or_empty(
        spark, f"{work_dir}/messages", PUBLISHED_MESSAGES_SCHEMA
    )
    return messages_df.select("arrival_seq", "session_id", *printable_message_columns())


def feed_to_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hourly imbalance history directly from the captured feed and read it back."""
    work_dir = new_work_dir(spark, "backfill")
    backfill_imbalance(read_table(spark, data_dir, "feed_capture"), work_dir)
    return read_hourly_table(spark, f"{work_dir}/history")


def stream_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming publisher, restarting it halfway, and return the books decoded from its messages."""
    work_dir = new_work_dir(spark, "live-books")
    for batch_df in split_at_median(
        read_table(spark, data_dir, "feed_capture"), "arrival_seq"
    ):
        publish_live_books(
            append_and_stream(batch_df, f"{work_dir}/inbox"),
            work_dir,
            Runner(f"{work_dir}/checkpoint"),
        )
    books_df = decode_messages(
        read_or_empty(spark, f"{work_dir}/messages", PUBLISHED_MESSAGES_SCHEMA)
    )
    return books_df.select("arrival_seq", "session_id", *RECORD_COLUMNS)


def stream_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sequence gaps in the streamed feed and return the resulting resync requests."""
    work_dir = new_work_dir(spark, "resync-requests")
    request_resyncs(
        stream_table(spark, data_dir, "feed_capture"),
        work_dir,
        Runner(f"{work_dir}/checkpoint"),
    )
    return read_or_empty(spark, f"{work_dir}/gaps", RESYNC_REQUESTS_SCHEMA)


def stream_feed_to_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through the entire hot path and return the latest-value table."""
    work_dir = new_work_dir(spark, "hot-path")
    serve_live_imbalance(
        stream_table(spark, data_dir, "feed_capture"),
        work_dir,
        Runner(f"{work_dir}/checkpoint"),
    )
    return LatestTable(spark, f"{work_dir}/latest").read().select(*WINDOW_COLUMNS)
