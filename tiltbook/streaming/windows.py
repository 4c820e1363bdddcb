"""Event-time aggregations over a stream of book events.

Events are validated before watermarking, so an invalid event never advances the watermark. All symbols
share one watermark: a window is emitted once, when any event is two seconds past its end.
Partial aggregation before each shuffle reduces skew from hot symbols, hot windows and duplicate rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    session_window,
    struct,
    timestamp_millis,
    try_add,
    unix_millis,
    window,
)

from tiltbook.functions.clock import DAY_MS, MINUTE_MS, SECOND_MS, floor_to
from tiltbook.functions.numbers import is_finite
from tiltbook.operators.events import (
    EVENT_FIELDS,
    filter_quoted_events,
    filter_valid_events,
)
from tiltbook.operators.imbalance import (
    ARRIVAL_ORDER_COLUMNS,
    ALLOWED_LATENESS,
    compute_event_measures,
    latest_event_sort_key,
    with_measures,
)
from tiltbook.schemas import MEASURE_COLUMNS

# Spark's watermark starts at 1970 and drops older events, so timestamps are shifted forward by this much. The shift
# is a multiple of the 400-year Gregorian cycle, so only the year of each date changes.
CLOCK_SHIFT_YEARS = 100_000
_CLOCK_SHIFT = CLOCK_SHIFT_YEARS // 400 * 146_097 * DAY_MS
# Name of the observation that reports each micro-batch's count of out-of-range event times (``off_the_clock``).
EVENT_TIME_OBSERVATION = "clock"


def is_valid_event_time() -> Column:
    """Check that the event time is in the supported timestamp range, within ``CLOCK_SHIFT_YEARS`` of 1970."""
    return col("event_time").between(DAY_MS - _CLOCK_SHIFT, _CLOCK_SHIFT)


def with_event_time(
    events: DataFrame, allowed_lateness_ms: int = ALLOWED_LATENESS
) -> DataFrame:
    """Add the timestamp column ``at`` with a watermark delay of ``allowed_lateness_ms``.

    Events outside the supported timestamp range are dropped and counted in the batch's progress report.
    """
    observed = events.observe(
        EVENT_TIME_OBSERVATION, count_if(~is_valid_event_time()).alias("off_the_clock")
    )
    timestamped = observed.filter(is_valid_event_time()).withColumn(
        "at", timestamp_millis(col("event_time") + _CLOCK_SHIFT)
    )
    return timestamped.withWatermark("at", _format_duration(allowed_lateness_ms))


def aggregate_closed_windows(
    measures: DataFrame, arrival_columns: Sequence[str] = ARRIVAL_ORDER_COLUMNS
) -> DataFrame:
    """Emit the latest event's measures per symbol and second as each window closes. Late events are dropped."""
    return _aggregate_per_second(measures, arrival_columns).drop("window")


def second_imbalance(events: DataFrame) -> DataFrame:
    """Compute each symbol's imbalance per one-second window, emitted once when the window closes."""
    return aggregate_closed_windows(compute_event_measures(events))


def minute_bars(events: DataFrame) -> DataFrame:
    """Compute the open, high, low, close and mean of each minute's finite one-second imbalances."""
    second_windows = _aggregate_per_second(
        compute_event_measures(events), ARRIVAL_ORDER_COLUMNS
    ).filter(is_finite("imbalance"))
    minute_window = window("window", _format_duration(MINUTE_MS))
    bars = second_windows.groupBy(
        "symbol",
        floor_to("window_start", MINUTE_MS).alias("minute_start"),
        minute_window,
    ).agg(
        count("*").alias("windows"),
        min_by("imbalance", "window_start").alias("open_imbalance"),
        F.max("imbalance").alias("high_imbalance"),
        F.min("imbalance").alias("low_imbalance"),
        max_by("imbalance", "window_start").alias("close_imbalance"),
        avg("imbalance").alias("mean_imbalance"),
    )
    return bars.drop("window")


def sliding_imbalance(
    events: DataFrame, length: int = 10 * SECOND_MS, step: int = 2 * SECOND_MS
) -> DataFrame:
    """Compute the mean, minimum and maximum imbalance of each symbol's quoted books over sliding windows."""
    books = with_measures(filter_quoted_events(events)).select(
        "arrival_seq", "symbol", "event_time", "imbalance"
    )
    window_options = {
        "slideDuration": _format_duration(step),
        "startTime": _format_duration(_CLOCK_SHIFT % step),
    }
    deduplicated = (
        with_event_time(books)
        .groupBy(
            "arrival_seq",
            "symbol",
            window("at", _format_duration(step), **window_options),
        )
        .agg(F.max("imbalance").alias("imbalance"))
    )
    aggregations = {
        "books": count("*"),
        "mean_imbalance": avg("imbalance"),
        "min_imbalance": F.min("imbalance"),
        "max_imbalance": F.max("imbalance"),
    }
    windows = deduplicated.groupBy(
        "symbol", window("window", _format_duration(length), **window_options)
    ).agg(*[expr.alias(name) for name, expr in aggregations.items()])
    bounds = [
        (unix_millis(f"window.{edge}") - _CLOCK_SHIFT).alias(f"window_{edge}")
        for edge in ("start", "end")
    ]
    return windows.select("symbol", *bounds, *aggregations)


def activity_spells(events: DataFrame, silence: int = 5 * SECOND_MS) -> DataFrame:
    """Sessionize each symbol's valid books, emitting a session after more than ``silence`` ms of inactivity."""
    # A session window would accept a late event whose own window is still open, splitting an already emitted
    # session. Deduplication determines lateness from the event's own time, and counts the rows it drops.
    books = with_event_time(
        filter_valid_events(events).select(*EVENT_FIELDS)
    ).dropDuplicates()
    session_windows = books.groupBy(
        "symbol", session_window("at", _format_duration(silence))
    ).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.max("last_update_id").alias("last_update_id"),
    )
    return session_windows.drop("session_window")


def _aggregate_per_second(
    measures: DataFrame, arrival_columns: Sequence[str]
) -> DataFrame:
    start = floor_to("event_time", SECOND_MS).alias("window_start")
    latest_per_window = (
        with_event_time(measures)
        .groupBy(start, "symbol", window("at", _format_duration(SECOND_MS)))
        .agg(
            max_by(
                struct(*MEASURE_COLUMNS), latest_event_sort_key(arrival_columns)
            ).alias("winner")
        )
    )
    end = try_add("window_start", lit(SECOND_MS)).alias("window_end")
    return latest_per_window.select("symbol", "window_start", end, "winner.*", "window")


def _format_duration(millis: int) -> str:
    return f"{millis} milliseconds"
