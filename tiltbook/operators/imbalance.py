"""Depth-weighted bid/ask imbalance per order book and per event-time window.

Each window is represented by its latest book: the one with the highest update id, with ties broken by
earliest arrival. Measures are computed before the shuffle, so only a few values per book are shuffled. The
latest book is selected with a partial aggregation, so a hot symbol or second produces one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    explode,
    inline,
    lit,
    max_by,
    struct,
    try_add,
)

from tiltbook.functions.clock import SECOND_MS, floor_to
from tiltbook.functions.depth import (
    ASK,
    BID,
    WEIGHTED_DEPTH,
    imbalance_ratio,
    weighted_depth,
)
from tiltbook.functions.formats import round_stored_measures
from tiltbook.functions.once import with_columns_once
from tiltbook.operators.events import EVENT_FIELDS, filter_valid_events
from tiltbook.schemas import WINDOW_BOUND_COLUMNS, MEASURE_COLUMNS

ARRIVAL_ORDER_COLUMNS = ("arrival_seq",)
# Watermark delay: a streaming job closes a window once it sees an event this long after the window's end.
ALLOWED_LATENESS = 2 * SECOND_MS


def with_measures(books: DataFrame, depth: int = WEIGHTED_DEPTH) -> DataFrame:
    """Add ``weighted_bids``, ``weighted_asks`` and ``imbalance`` to events with parsed quantities."""
    depth_cols = {
        "weighted_bids": weighted_depth("bid_quantities", depth),
        "weighted_asks": weighted_depth("ask_quantities", depth),
    }
    return books.withColumns(depth_cols).withColumn(
        "imbalance", imbalance_ratio(*map(col, depth_cols))
    )


def compute_event_measures(
    events: DataFrame,
    arrival_cols: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
    depth: int = WEIGHTED_DEPTH,
) -> DataFrame:
    """Return the identifiers and measures of valid events. ``arrival_cols`` defines their arrival order."""
    return with_measures(filter_valid_events(events), depth).select(
        *arrival_cols, *EVENT_FIELDS, *MEASURE_COLUMNS
    )


def latest_event_sort_key(
    arrival_cols: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
) -> Column:
    """Return a sort key that is greatest for the highest update id, breaking ties by earliest arrival."""
    return struct(
        "last_update_id", *[bitwise_not(name).alias(name) for name in arrival_cols]
    )


def select_latest_per_window(
    books: DataFrame,
    columns: Sequence[str],
    arrival_cols: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
    width: int = SECOND_MS,
) -> DataFrame:
    """Return the window bounds and the latest book's ``columns`` for each symbol and window."""
    latest_books = books.groupBy(
        floor_to("event_time", width).alias("window_start"), "symbol"
    ).agg(max_by(struct(*columns), latest_event_sort_key(arrival_cols)).alias("winner"))
    window_end = try_add("window_start", lit(width)).alias("window_end")
    return latest_books.select("symbol", "window_start", window_end, "winner.*")


def windowed_imbalance(
    events: DataFrame,
    arrival_cols: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
    width: int = SECOND_MS,
    depth: int = WEIGHTED_DEPTH,
) -> DataFrame:
    """Compute each symbol's measures for every ``width``-millisecond window that contains a valid event."""
    return select_latest_per_window(
        compute_event_measures(events, arrival_cols, depth),
        MEASURE_COLUMNS,
        arrival_cols,
        width,
    )


def event_imbalance(events: DataFrame) -> DataFrame:
    """Return the deduplicated measures of all valid events."""
    return compute_event_measures(events).drop("last_update_id").distinct()


def latest_book_per_window(events: DataFrame, width: int = SECOND_MS) -> DataFrame:
    """Return the latest book for each symbol and window, unmodified and at full depth."""
    columns = ["arrival_seq", "event_time", "last_update_id", "bids", "asks"]
    return select_latest_per_window(filter_valid_events(events), columns, width=width)


def latest_window_per_symbol(windows: DataFrame) -> DataFrame:
    """Return the latest window for each symbol."""
    latest = max_by(
        struct(*WINDOW_BOUND_COLUMNS, *MEASURE_COLUMNS), "window_start"
    ).alias("newest")
    return windows.groupBy("symbol").agg(latest).select("symbol", "newest.*")


def latest_per_symbol(windows: DataFrame) -> DataFrame:
    """Return the latest window for each symbol, rounded to the precision of the latest-value store."""
    return latest_window_per_symbol(windows).withColumns(round_stored_measures())


def parameter_sweep(
    events: DataFrame, widths: Sequence[int], depths: Sequence[int]
) -> DataFrame:
    """Compute the imbalance for every combination of window width and depth in one scan and one shuffle."""
    books = filter_valid_events(events)
    depth_structs = []
    for depth in depths:
        # One step per depth keeps each generated method small enough for the JVM to compile.
        depth_cols = {
            f"{side}_{depth}": weighted_depth(f"{side}_quantities", depth)
            for side in (BID, ASK)
        }
        books = with_columns_once(books, depth_cols)
        depth_structs.append(
            struct(
                lit(depth).alias("depth"),
                imbalance_ratio(*map(col, depth_cols)).alias("imbalance"),
            )
        )
    return (
        books.withColumn("by_depth", array(*depth_structs))
        .withColumn("width_ms", explode(lit(list(widths))))
        .groupBy(
            floor_to("event_time", col("width_ms")).alias("window_start"),
            "width_ms",
            "symbol",
        )
        .agg(max_by("by_depth", latest_event_sort_key()).alias("by_depth"))
        .select("*", inline("by_depth"))
        .select("width_ms", "depth", "symbol", "window_start", "imbalance")
    )
