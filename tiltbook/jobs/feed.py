"""Batch jobs that process captured feed frames."""

from pyspark.sql import DataFrame

from tiltbook.execution import cached, run_concurrently
from tiltbook.functions.depth import WEIGHTED_DEPTH
from tiltbook.jobs.book_store import BookStore
from tiltbook.operators.imbalance import windowed_imbalance
from tiltbook.operators.replay import publish_books
from tiltbook.schemas import MESSAGE_POSITION_COLUMNS, SESSION_KEY
from tiltbook.sources.feed import (
    build_feed_log,
    estimate_frame_entries,
    read_diffs,
    read_snapshots,
    rejected_frames,
)
from tiltbook.sources.history import upsert_hourly_table
from tiltbook.sources.latest import LatestTable
from tiltbook.sources.sinks import append_new_rows
from tiltbook.sources.topic import SCHEMA_ID, encode_events

# Schema of the published books table, shared by the batch and streaming jobs.
PUBLISHED_MESSAGES_SCHEMA = (
    "arrival_seq bigint, session_id bigint, topic_partition int, topic_offset bigint, "
    "msg_key binary, msg_value binary"
)


def publish_feed(frames: DataFrame, output: str, schema_id: int = SCHEMA_ID) -> None:
    """Rebuild every book in a capture. Write one row per published book to ``messages``, sequence gaps to ``gaps``."""
    log = build_feed_log(frames)
    with cached(log.rows):
        messages = encode_events(publish_books(log), schema_id)
        append_new_rows(
            messages, f"{output}/messages", MESSAGE_POSITION_COLUMNS, "topic_partition"
        )
        append_new_rows(log.gaps().hint("rebalance"), f"{output}/gaps", SESSION_KEY)


def backfill_imbalance(frames: DataFrame, output: str) -> None:
    """Compute every imbalance window in a capture and upsert them into the ``history`` and ``latest`` tables."""
    # Levels beyond WEIGHTED_DEPTH do not affect the result, so skip computing them.
    books = publish_books(build_feed_log(frames), WEIGHTED_DEPTH)
    with cached(windowed_imbalance(books)) as windows:
        upsert_hourly_table(windows, f"{output}/history")
        LatestTable(frames.sparkSession, f"{output}/latest").upsert(windows)


def triage_frames(frames: DataFrame, output: str) -> None:
    """Ingest a capture into the typed ``diffs`` and ``snapshots`` tables, routing invalid frames to ``rejected``."""
    run_concurrently(
        frames.sparkSession,
        lambda: append_new_rows(read_diffs(frames), f"{output}/diffs", ["arrival_seq"]),
        lambda: append_new_rows(
            read_snapshots(frames), f"{output}/snapshots", SESSION_KEY
        ),
        lambda: append_new_rows(
            rejected_frames(frames), f"{output}/rejected", ["arrival_seq"]
        ),
    )


def merge_feed_levels(frames: DataFrame, path: str) -> None:
    """Incrementally merge captured frames into a table of every session's current price levels."""
    BookStore(frames.sparkSession, path).merge(
        read_snapshots(frames), read_diffs(frames), estimate_frame_entries(frames)
    )
