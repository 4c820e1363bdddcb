"""Data quality checks for the book stream, and the impact of late events on a streaming job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    lit,
    max_by,
    struct,
    try_add,
    try_subtract,
    when,
)

from tiltbook.execution import checkpoint_df
from tiltbook.functions.clock import SECOND_MS, floor_to
from tiltbook.functions.numbers import INFINITY, is_finite
from tiltbook.functions.once import with_columns_once
from tiltbook.operators.events import (
    EVENT_FIELDS,
    NUMERIC_ARRAY_COLUMNS,
    filter_valid_events,
    with_numeric_arrays,
)
from tiltbook.operators.imbalance import (
    ALLOWED_LATENESS,
    compute_event_measures,
    latest_event_sort_key,
)
from tiltbook.operators.slicing import plan_slices, with_preceding_max
from tiltbook.operators.timeline import with_adjacent_value


def quality_report(events: DataFrame) -> DataFrame:
    """Count invalid, one-sided, crossed and out-of-sequence books per symbol, and those with out-of-range values."""
    symbol = coalesce("symbol", lit("")).alias("symbol")
    bid = get("bid_prices", 0)
    ask = get("ask_prices", 0)
    numeric_values = concat(*NUMERIC_ARRAY_COLUMNS)
    book_checks = {
        "empty_side": bid.isNull() | ask.isNull(),
        "odd_numbers": (array_min(numeric_values) < 0)
        | (array_max(numeric_values) >= INFINITY),
        "crossed": is_finite(bid) & is_finite(ask) & (bid >= ask),
    }
    flagged_df = with_columns_once(with_numeric_arrays(events), book_checks)
    flagged_df = flagged_df.select(
        symbol, "arrival_seq", "last_update_id", "is_valid", *book_checks
    ).distinct()

    slices = plan_slices(
        events.select(symbol, "arrival_seq"), ["symbol"], "arrival_seq"
    )
    lagged_df = with_adjacent_value(
        slices.assign(flagged_df, col("arrival_seq")),
        "previous_id",
        "last_update_id",
        keys=["symbol", "is_valid"],
        bucket=slices.columns,
        order=["arrival_seq"],
    )
    all_checks = {name: col(name) for name in book_checks} | {
        "id_repeats": col("last_update_id") == col("previous_id"),
        "id_rewinds": col("last_update_id") < col("previous_id"),
    }
    return lagged_df.groupBy("symbol").agg(
        count("*").alias("event_count"),
        count_if(~col("is_valid")).alias("invalid"),
        *[
            count_if(col("is_valid") & condition).alias(name)
            for name, condition in all_checks.items()
        ],
    )


def late_events(events: DataFrame, disorder: int = ALLOWED_LATENESS) -> DataFrame:
    """Return valid events that a record-at-a-time job drops because an earlier arrival closed their window."""
    lateness_df = _with_lateness(
        filter_valid_events(events).select("arrival_seq", "symbol", "event_time"),
        disorder,
    )
    late_df = lateness_df.filter("is_late")
    return late_df.select(
        "arrival_seq", "symbol", "event_time", "window_end", "seen_time", "late_by_ms"
    )


def live_versus_backfill(
    events: DataFrame, disorder: int = ALLOWED_LATENESS
) -> DataFrame:
    """Compare each window's imbalance with and without late events, and label it same, changed or lost."""
    book = struct("arrival_seq", "imbalance")
    on_time_key = when(~col("is_late"), latest_event_sort_key())
    latest_df = (
        _with_lateness(
            compute_event_measures(events).drop("weighted_bids", "weighted_asks"),
            disorder,
        )
        .groupBy("window_start", "symbol")
        .agg(
            max_by(book, latest_event_sort_key()).alias("backfill"),
            max_by(book, on_time_key).alias("live"),
        )
    )
    status = (
        when(col("live").isNull(), "lost")
        .when(col("live.arrival_seq") != col("backfill.arrival_seq"), "changed")
        .otherwise("same")
    )
    return latest_df.select(
        "symbol",
        "window_start",
        col("backfill.imbalance").alias("backfill_imbalance"),
        col("live.imbalance").alias("live_imbalance"),
        status.alias("verdict"),
    )


def tolerance_sweep(events: DataFrame, tolerances_ms: Sequence[int]) -> DataFrame:
    """Count a streaming job's dropped events and lost or changed windows for each allowed lateness.

    Allowed lateness adds the same amount of latency to every result, so use this table to tune it.
    """
    valid_df = filter_valid_events(events).select("arrival_seq", *EVENT_FIELDS)
    lateness = coalesce("late_by_ms", lit(-1))
    disorder = col("disorder_ms")
    dropped_counts = [
        struct(
            lit(millis).alias("disorder_ms"),
            count_if(lateness >= millis).alias("late_events"),
        )
        for millis in tolerances_ms
    ]
    windows_df = (
        _with_lateness(valid_df, disorder=0)
        .groupBy("window_start", "symbol")
        .agg(
            count("*").alias("events"),
            F.min(lateness).alias("least_overdue"),
            max_by(lateness, latest_event_sort_key()).alias("winner_overdue"),
            array(*dropped_counts).alias("dropped"),
        )
    )
    is_lost = col("least_overdue") >= disorder
    return (
        windows_df.select("*", inline("dropped"))
        .groupBy(disorder)
        .agg(
            F.sum("events").alias("events"),
            F.sum("late_events").alias("late_events"),
            count("*").alias("windows"),
            count_if(is_lost).alias("lost_windows"),
            count_if(~is_lost & (col("winner_overdue") >= disorder)).alias(
                "changed_windows"
            ),
        )
    )


def _with_lateness(events: DataFrame, disorder: int) -> DataFrame:
    """Deduplicate events and add lateness columns, based on the maximum event time of earlier arrivals."""
    max_time_df = with_preceding_max(
        checkpoint_df(events.distinct()), "arrival_seq", "event_time", "seen_time"
    )
    return (
        max_time_df.withColumn("window_start", floor_to("event_time", SECOND_MS))
        .withColumn("window_end", try_add("window_start", lit(SECOND_MS)))
        .withColumn(
            "late_by_ms",
            try_subtract("seen_time", try_add("window_end", lit(disorder))),
        )
        .withColumn("is_late", (col("late_by_ms") >= 0).eqNullSafe(True))
    )
