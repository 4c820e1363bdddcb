"""Client-facing outputs: lookup responses, per-second feed frames and dashboard gauges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    get,
    greatest,
    isnan,
    least,
    lit,
    pmod,
    sequence,
    try_subtract,
    unix_millis,
    upper,
    when,
)

from tiltbook.execution import checkpoint_df
from tiltbook.functions.clock import HOUR_MS, SECOND_MS, floor_to, time_of_day
from tiltbook.operators.joins import skew_safe_join, salted_join
from tiltbook.operators.timeline import (
    collect_hourly_values,
    join_as_of,
    as_of_index,
    forward_fill_hourly_values,
)
from tiltbook.schemas import MEASURE_COLUMNS, WINDOW_COLUMNS

# Error prefix for a lookup with no match; the symbol is appended exactly as requested.
NOT_FOUND_PREFIX = "No data for "


def build_lookup_responses(requests: DataFrame, latest_values: DataFrame) -> DataFrame:
    """Build one response per request with a non-null symbol: the uppercased symbol's latest value, or an error."""
    valid_requests = (
        requests.filter(col("symbol").isNotNull())
        .select("request_id", col("symbol").alias("typed"))
        .distinct()
    )
    lookup_df = latest_values.withColumn("key", col("symbol"))
    responses = skew_safe_join(
        valid_requests.withColumn("key", upper("typed")),
        lookup_df,
        ["key"],
        "request_id",
        "left",
    )
    error = when(col("symbol").isNull(), concat(lit(NOT_FOUND_PREFIX), "typed"))
    return responses.select("request_id", *WINDOW_COLUMNS, error.alias("error"))


def audit_lookups(requests: DataFrame, history: DataFrame) -> DataFrame:
    """For each request, return its symbol's value as of the request time and the age of that value."""
    requested_at_ms = unix_millis("requested_at").alias("asked_at")
    distinct_requests = requests.distinct().select(
        "request_id", upper("symbol").alias("symbol"), requested_at_ms
    )
    return join_as_of(
        distinct_requests, history, "asked_at", ["imbalance"], "request_id"
    ).select(
        "request_id",
        when(col("window_end").isNotNull(), col("symbol")).alias("symbol"),
        "window_end",
        "imbalance",
        try_subtract("asked_at", "window_end").alias("age_ms"),
    )


def build_feed_frames(subscriptions: DataFrame, history: DataFrame) -> DataFrame:
    """Build one frame per subscription per second with the symbol's latest window, even if unchanged.

    Each subscription hour is joined to one row of that hour's values. Polls are exploded only after the last shuffle.
    """
    hourly_values = collect_hourly_values(history, MEASURE_COLUMNS)
    first_values = hourly_values.groupBy("symbol").agg(
        F.min(col("values")[0]["window_end"]).alias("first_value")
    )
    opened_at_ms = unix_millis("opened_at")
    # Polls before a symbol's first value would return no data, so they are never generated.
    first_poll = greatest(
        opened_at_ms, col("first_value") + pmod(opened_at_ms, lit(SECOND_MS))
    )
    subscription_hours = checkpoint_df(
        skew_safe_join(
            subscriptions.withColumn("symbol", upper("symbol")),
            first_values,
            ["symbol"],
            "subscription_id",
        )
        .select(
            "subscription_id",
            "symbol",
            first_poll.alias("first"),
            (unix_millis("closed_at") - 1).alias("last"),
        )
        .filter(col("first") <= col("last"))
        .withColumn(
            "hour", explode(sequence(floor_to("first", HOUR_MS), "last", lit(HOUR_MS)))
        )
    )
    filled_values = forward_fill_hourly_values(subscription_hours, hourly_values)
    joined_df = salted_join(
        subscription_hours,
        filled_values,
        ["symbol", "hour"],
        "subscription_id",
        "left",
        fan_out=HOUR_MS // SECOND_MS,
    )

    # All polls of a subscription share this offset from a whole second, while windows end on whole seconds.
    offset_ms = pmod("first", lit(SECOND_MS))
    hour_first_poll = greatest("first", col("hour") + offset_ms)
    hour_last_poll = (
        floor_to(least("last", col("hour") + (HOUR_MS - 1)) - offset_ms, SECOND_MS)
        + offset_ms
    )
    value_indices = sequence(as_of_index(hour_first_poll), as_of_index(hour_last_poll))
    exploded_df = joined_df.filter(hour_first_poll <= hour_last_poll).withColumn(
        "index", explode(value_indices)
    )
    value = get("values", "index")
    next_value = get("values", col("index") + 1)
    validity_ranges = exploded_df.select(
        "subscription_id",
        "symbol",
        value.alias("value"),
        greatest(hour_first_poll, value["window_end"] + offset_ms).alias("since"),
        least(hour_last_poll, next_value["window_end"] - 1).alias("until"),
    )
    poll_time = explode(sequence("since", "until", lit(SECOND_MS))).alias("poll_time")
    return validity_ranges.select("subscription_id", poll_time, "symbol", "value.*")


def build_gauges(latest_values: DataFrame) -> DataFrame:
    """Build a gauge for each row: the imbalance scaled to 0-100, a bid-heavy flag and the window end time."""
    imbalance = col("imbalance")
    return latest_values.select(
        "symbol",
        "imbalance",
        F.round((imbalance + 1) / 2 * 100, 1).alias("gauge_pct"),
        ((imbalance > 0) & ~isnan(imbalance)).eqNullSafe(True).alias("bid_heavy"),
        time_of_day("window_end").alias("last_update"),
    )
