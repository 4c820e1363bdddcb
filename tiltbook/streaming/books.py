"""Streaming jobs that consume feed frames and maintain a live order book per session.

A session's frames must arrive in ``arrival_seq`` order across batches; order within a batch does not
matter. Out-of-order diffs are recorded in the ``skipped`` table. After a sequence gap, a session stops
publishing and its symbol resumes with the next session. Session state never expires, no matter how long
the session is idle.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tiltbook.execution import cached, run_concurrently
from tiltbook.functions.clock import SECOND_MS
from tiltbook.functions.depth import WEIGHTED_DEPTH
from tiltbook.jobs.book_store import BookStore, LevelRetention
from tiltbook.operators.imbalance import (
    ALLOWED_LATENESS,
    compute_event_measures,
    select_latest_per_window,
)
from tiltbook.operators.replay import publish_books
from tiltbook.operators.sequencing import SessionLog
from tiltbook.schemas import MEASURE_COLUMNS, MESSAGE_POSITION_COLUMNS
from tiltbook.sources.feed import estimate_frame_entries, read_diffs, read_snapshots
from tiltbook.sources.latest import LatestTable
from tiltbook.sources.sinks import deliver_batch
from tiltbook.sources.tables import create_empty_df
from tiltbook.sources.topic import SCHEMA_ID, encode_events
from tiltbook.sources.versioned import VersionedTable
from tiltbook.streaming.runner import Runner

LogHandler = Callable[[SessionLog, int], None]

RESYNC_REQUESTS_SCHEMA = "symbol string, session_id bigint, arrival_seq bigint, expected_id bigint, received_id bigint"
BOOK_MEASURES_SCHEMA = (
    "arrival_seq bigint, symbol string, event_time bigint, last_update_id bigint, "
    "imbalance double, weighted_bids double, weighted_asks double"
)


def publish_live_books(
    frames: DataFrame, output: str, runner: Runner, schema_id: int = SCHEMA_ID
) -> list[StreamingQuery]:
    """Append a message per published book to ``messages``, and every sequence gap to ``gaps``."""

    def write_messages(log: SessionLog, batch_id: int) -> None:
        messages = encode_events(publish_books(log), schema_id).sortWithinPartitions(
            *MESSAGE_POSITION_COLUMNS
        )
        deliver_batch(messages, f"{output}/messages", batch_id)

    handlers = {
        "messages": write_messages,
        "gaps": partial(_write_sequence_gaps, output),
    }
    return [_start_session_query(frames, output, runner, "live", handlers)]


def request_resyncs(
    frames: DataFrame, output: str, runner: Runner
) -> list[StreamingQuery]:
    """Append a row to ``gaps`` as soon as a session misses updates. State holds only ids, not books."""
    return [
        _start_session_query(
            frames,
            output,
            runner,
            "none",
            {"gaps": partial(_write_sequence_gaps, output)},
        )
    ]


def serve_live_imbalance(
    frames: DataFrame, output: str, runner: Runner
) -> list[StreamingQuery]:
    """Rebuild books from frames, aggregate them into one-second windows and upsert into the ``latest`` table.

    The whole hot path runs as one query. Books in open windows are buffered in a small state table between
    batches. Books whose window closed before their batch are written to the ``late`` table.
    """
    spark = frames.sparkSession
    latest_table = LatestTable(spark, f"{output}/latest")
    state_table = VersionedTable(
        spark, f"{runner.checkpoint}/pending", BOOK_MEASURES_SCHEMA
    )

    def upsert_closed_windows(log: SessionLog, batch_id: int) -> None:
        pending_books = (
            state_table.read(batch_id - 1)
            if batch_id
            else create_empty_df(spark, BOOK_MEASURES_SCHEMA)
        )
        new_books = compute_event_measures(publish_books(log, WEIGHTED_DEPTH))
        with cached(new_books):
            books = pending_books.unionByName(new_books)
            was_closed = _in_closed_window(pending_books)
            is_closed = _in_closed_window(books)
            if not new_books.filter(was_closed).isEmpty():
                deliver_batch(new_books.filter(was_closed), f"{output}/late", batch_id)
            run_concurrently(
                spark,
                partial(
                    latest_table.upsert,
                    select_latest_per_window(
                        books.filter(is_closed & ~was_closed), MEASURE_COLUMNS
                    ),
                ),
                partial(state_table.write, books.filter(~is_closed), batch_id),
            )

    return [
        _start_session_query(
            frames, output, runner, "live", {"late": upsert_closed_windows}
        )
    ]


def _in_closed_window(seen_books: DataFrame) -> Column:
    """Check whether a book's window is closed under the watermark derived from ``seen_books``."""
    max_event_time = seen_books.agg(F.max("event_time")).first()[0]
    if max_event_time is None:
        return lit(False)
    return col("event_time") < lit(
        max((max_event_time - ALLOWED_LATENESS) // SECOND_MS * SECOND_MS, -(2**63))
    )


def _start_session_query(
    frames: DataFrame,
    output: str,
    runner: Runner,
    level_retention: LevelRetention,
    handlers: Mapping[str, LogHandler],
) -> StreamingQuery:
    """Start a query that updates session state and passes each batch's log to ``handlers``, keyed by output table."""
    store = BookStore(
        frames.sparkSession,
        f"{runner.checkpoint}/sessions",
        level_retention,
        f"{output}/skipped",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        consumers = [
            partial(handler, batch_id=batch_id) for handler in handlers.values()
        ]
        store.advance(
            batch_id,
            read_snapshots(batch),
            read_diffs(batch),
            estimate_frame_entries(batch),
            consumers,
        )

    return runner.each_batch(
        frames,
        "books",
        process_batch,
        [f"{output}/{table}" for table in (*handlers, "skipped")],
    )


def _write_sequence_gaps(output: str, log: SessionLog, batch_id: int) -> None:
    gaps = log.gaps()
    if not gaps.isEmpty():
        deliver_batch(gaps.hint("rebalance"), f"{output}/gaps", batch_id)
