"""Streaming jobs that compare each closed window with preceding ones, and streaming book deduplication.

Windows close in event-time order, so each micro-batch is processed as a batch job together with a small
state table of each symbol's latest windows. Bucketing by hour spreads a hot symbol across tasks.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnan,
    lag,
    lit,
    row_number,
    try_subtract,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tiltbook.execution import run_concurrently
from tiltbook.functions.clock import HOUR_MS, SECOND_MS, floor_to
from tiltbook.functions.depth import ASK, BID
from tiltbook.functions.formats import round_stored_measures
from tiltbook.operators.events import EVENT_FIELDS, deduplicate_events
from tiltbook.operators.imbalance import ALLOWED_LATENESS
from tiltbook.operators.timeline import (
    bucket_by_hour_with_overlap,
    symbol_hour_window,
    with_adjacent_value,
)
from tiltbook.schemas import SIDES, WINDOWS
from tiltbook.sources.sinks import deliver_batch
from tiltbook.sources.tables import read_or_empty
from tiltbook.sources.versioned import VersionedTable
from tiltbook.streaming.runner import Runner
from tiltbook.streaming.windows import second_imbalance

_BOOK_KEY_SCHEMA = "symbol string, event_time bigint, last_update_id bigint"
DISTINCT_BOOKS_SCHEMA = f"{_BOOK_KEY_SCHEMA}, {SIDES}, arrival_seq bigint"
CHANGES_SCHEMA = (
    "symbol string, window_end bigint, imbalance double, previous_imbalance double"
)
ALERTS_SCHEMA = (
    "symbol string, run_start bigint, side string, alert_time bigint, imbalance double"
)


def push_changes(
    events: DataFrame, output: str, runner: Runner
) -> list[StreamingQuery]:
    """Append a row to ``changes`` whenever a symbol's served (rounded) imbalance changes."""
    return [
        _start_signal_query(
            events, f"{output}/changes", runner, _get_imbalance_changes, look_back=1
        )
    ]


def raise_pressure_alerts(
    events: DataFrame,
    output: str,
    runner: Runner,
    threshold: float = 0.5,
    seconds: int = 3,
) -> list[StreamingQuery]:
    """Append one row to ``alerts`` when imbalance meets ``threshold`` on the same side for ``seconds`` in a row."""
    detect_alerts = partial(
        _detect_sustained_imbalance_alerts, threshold=threshold, seconds=seconds
    )
    return [
        _start_signal_query(
            events, f"{output}/alerts", runner, detect_alerts, look_back=seconds
        )
    ]


def pass_distinct_books(
    events: DataFrame, output: str, runner: Runner
) -> list[StreamingQuery]:
    """Deduplicate valid books across batches and append them to ``books``.

    The built-in ``dropDuplicates`` keeps an arbitrary duplicate instead of the first, and an aggregate would hold
    whole books in state. This stores only keys, and only within the allowed lateness of the latest event.
    Books already older than that when their batch starts go to the ``late`` table instead.
    """
    spark = events.sparkSession
    key_columns = list(EVENT_FIELDS)
    state_table = VersionedTable(spark, f"{runner.checkpoint}/recent", _BOOK_KEY_SCHEMA)

    def is_within_watermark(seen_keys: DataFrame) -> Column:
        watermark = try_subtract(
            seen_keys.agg(F.max("event_time")).scalar(), lit(ALLOWED_LATENESS)
        )
        return watermark.isNull() | (col("event_time") >= watermark)

    def append_distinct_books(batch: DataFrame, batch_id: int) -> None:
        books = deduplicate_events(batch)
        previous_version = state_table.newest(before=batch_id)
        seen_keys = (
            None if previous_version is None else state_table.read(previous_version)
        )
        if seen_keys is not None:
            late_books = books.filter(~is_within_watermark(seen_keys))
            if not late_books.isEmpty():
                deliver_batch(late_books, f"{output}/late", batch_id)
            books = books.filter(is_within_watermark(seen_keys)).join(
                seen_keys, key_columns, "left_anti"
            )
        deliver_batch(books, f"{output}/books", batch_id)
        written_keys = read_or_empty(
            spark, f"{output}/books/batch_id={batch_id}", _BOOK_KEY_SCHEMA
        )
        seen_keys = (
            written_keys if seen_keys is None else seen_keys.unionByName(written_keys)
        )
        state_table.write(seen_keys.filter(is_within_watermark(seen_keys)), batch_id)

    return [
        runner.each_batch(
            events,
            "distinct",
            append_distinct_books,
            [f"{output}/books", f"{output}/late"],
        )
    ]


def _start_signal_query(
    events: DataFrame,
    path: str,
    runner: Runner,
    compute_signal: Callable[[DataFrame], DataFrame],
    look_back: int,
) -> StreamingQuery:
    """Run ``compute_signal`` on newly closed windows (flagged ``is_new``) and the previous ``look_back`` per symbol."""
    state_table = VersionedTable(
        events.sparkSession, f"{runner.checkpoint}/recent", WINDOWS
    )
    recency_rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("window_start"))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        windows = batch.withColumn("is_new", lit(True))
        previous_version = state_table.newest(before=batch_id)
        if previous_version is not None:
            windows = windows.unionByName(
                state_table.read(previous_version).withColumn("is_new", lit(False))
            )
        # Spark also applies the rank limit before the shuffle, so few rows per symbol are shuffled.
        recent_windows = (
            windows.withColumn("age", recency_rank)
            .filter(col("age") <= look_back)
            .select(*batch.columns)
        )
        run_concurrently(
            batch.sparkSession,
            lambda: deliver_batch(compute_signal(windows), path, batch_id),
            lambda: state_table.write(recent_windows, batch_id),
        )

    return runner.each_result(
        second_imbalance(events), "windows", process_batch, [path]
    )


def _get_imbalance_changes(windows: DataFrame) -> DataFrame:
    rounded = windows.withColumns(
        {**round_stored_measures(), "hour": floor_to("window_start", HOUR_MS)}
    )
    with_previous = with_adjacent_value(
        rounded,
        "previous_imbalance",
        "imbalance",
        keys=["symbol"],
        bucket=["hour"],
        order=["window_start"],
    )
    changed = with_previous.filter(
        col("is_new") & ~col("imbalance").eqNullSafe(col("previous_imbalance"))
    )
    return changed.select("symbol", "window_end", "imbalance", "previous_imbalance")


def _detect_sustained_imbalance_alerts(
    windows: DataFrame, threshold: float, seconds: int
) -> DataFrame:
    imbalance = col("imbalance")
    start = col("window_start")
    imbalanced_windows = windows.filter(
        (F.abs(imbalance) >= threshold) & ~isnan(imbalance)
    )
    with_side = imbalanced_windows.withColumn(
        "side", when(imbalance > 0, BID).otherwise(ASK)
    )

    def is_sustained_for(num_windows: int) -> Column:
        side_window = symbol_hour_window("side")
        return (start - lag(start, num_windows - 1).over(side_window)).eqNullSafe(
            (num_windows - 1) * SECOND_MS
        )

    return (
        bucket_by_hour_with_overlap(with_side, before=seconds * SECOND_MS)
        .withColumn(
            "completes_run", is_sustained_for(seconds) & ~is_sustained_for(seconds + 1)
        )
        .filter(col("completes_run") & col("is_own") & col("is_new"))
        .select(
            "symbol",
            (start - (seconds - 1) * SECOND_MS).alias("run_start"),
            "side",
            col("window_end").alias("alert_time"),
            "imbalance",
        )
    )
