"""Price, execution cost and return metrics from quoted order books, for evaluating imbalance as a signal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
)

from tiltbook.functions.clock import HOUR_MS, MINUTE_MS, SECOND_MS, floor_to, hour_label
from tiltbook.functions.depth import ASK, BID
from tiltbook.operators.events import filter_quoted_events
from tiltbook.operators.imbalance import select_latest_per_window, with_measures
from tiltbook.operators.timeline import bucket_by_hour_with_overlap, value_at_offset

BASIS_POINTS = 10_000
# Absolute returns up to this many basis points are treated as rounding noise rather than price moves.
MIN_PRICE_MOVE = 1e-6


def forward_returns(
    quotes: DataFrame, features: Sequence[str], horizons: Sequence[int] = (1,)
) -> DataFrame:
    """Compute returns from each second's latest quote to the one exactly ``horizons`` seconds later, if it exists.

    Each row contains the earlier quote's ``features``, the ``horizon_seconds`` and the mid price's ``return_bps``.
    """
    latest_quotes = select_latest_per_window(quotes, ["mid", *features])
    future_mids = [
        struct(
            lit(horizon).alias("horizon_seconds"),
            value_at_offset(horizon, "mid").alias("later_mid"),
        )
        for horizon in horizons
    ]
    return_bps = BASIS_POINTS * (col("later_mid") / col("mid") - 1)
    return (
        bucket_by_hour_with_overlap(latest_quotes, after=max(horizons) * SECOND_MS)
        .withColumn("by_horizon", array(*future_mids))
        .filter("is_own")
        .select("symbol", "window_start", "mid", *features, inline("by_horizon"))
        .filter(col("later_mid").isNotNull())
        .select(
            "symbol",
            "window_start",
            *features,
            "horizon_seconds",
            return_bps.alias("return_bps"),
        )
    )


def imbalance_returns(events: DataFrame, horizons: Sequence[int] = (1,)) -> DataFrame:
    """Compute ``forward_returns`` with imbalance as the only feature."""
    return forward_returns(
        with_measures(filter_quoted_events(events)), ["imbalance"], horizons
    )


def returns_by_imbalance(
    events: DataFrame, horizons: Sequence[int] = (1, 5, 10), bins: int = 8
) -> DataFrame:
    """Aggregate forward mid-price returns across all symbols into ``bins`` equal-width imbalance bins per horizon."""
    return_bps = col("return_bps")
    imbalance_bin = least(
        floor((col("imbalance") + 1) * (bins / 2)), lit(bins - 1)
    ).cast("int")
    return (
        imbalance_returns(events, horizons)
        .groupBy("horizon_seconds", imbalance_bin.alias("imbalance_bin"))
        .agg(
            count("*").alias("pairs"),
            avg(return_bps).alias("mean_return_bps"),
            count_if(return_bps > MIN_PRICE_MOVE).alias("ups"),
            count_if(return_bps < -MIN_PRICE_MOVE).alias("downs"),
        )
    )


def quote_bars(events: DataFrame) -> DataFrame:
    """Build one-minute OHLC bars of the mid price, with time-weighted average spread and imbalance.

    Quotes are pre-aggregated to one row per millisecond, so each bar has at most 60,000 input rows.
    """
    spread_bps = (BASIS_POINTS * col("spread") / col("mid")).alias("spread_bps")
    quotes = with_measures(filter_quoted_events(events))
    quotes_by_ms = (
        quotes.select(
            "arrival_seq", "symbol", "event_time", "mid", spread_bps, "imbalance"
        )
        .distinct()
        .groupBy("symbol", "event_time")
        .agg(
            count("*").alias("quotes"),
            min_by("mid", "arrival_seq").alias("first_mid"),
            F.max("mid").alias("high_mid"),
            F.min("mid").alias("low_mid"),
            *[
                max_by(name, "arrival_seq").alias(name)
                for name in ("mid", "spread_bps", "imbalance")
            ],
        )
        .withColumn("minute_start", floor_to("event_time", MINUTE_MS))
    )
    bar_window = Window.partitionBy("symbol", "minute_start").orderBy("event_time")
    offset_ms = col("event_time") - col("minute_start")
    duration_ms = col("held")
    return (
        quotes_by_ms.withColumn(
            "held", lead(offset_ms, 1, MINUTE_MS).over(bar_window) - offset_ms
        )
        .groupBy("symbol", "minute_start")
        .agg(
            F.sum("quotes").alias("quotes"),
            min_by("first_mid", "event_time").alias("open_mid"),
            F.max("high_mid").alias("high_mid"),
            F.min("low_mid").alias("low_mid"),
            max_by("mid", "event_time").alias("close_mid"),
            (F.sum(duration_ms * col("spread_bps")) / F.sum(duration_ms)).alias(
                "spread_bps"
            ),
            (F.sum(duration_ms * col("imbalance")) / F.sum(duration_ms)).alias(
                "mean_imbalance"
            ),
        )
    )


def sweep_costs(
    events: DataFrame, notionals: Sequence[int] = (10, 1_000, 100_000)
) -> DataFrame:
    """Compute mean fill ratio and slippage per symbol and hour for market orders sweeping one side of each book."""
    fill_cols = [_walk_book_side(side, notionals).alias(side) for side in (BID, ASK)]
    fills = filter_quoted_events(events).select(
        "arrival_seq", "symbol", "event_time", "mid", *fill_cols
    )
    orders = [
        struct(
            lit(side).alias("side"),
            lit(notional).cast("bigint").alias("notional"),
            least(col(f"{side}.worth"), lit(float(notional))).alias("spent"),
            col(f"{side}.taken_{notional}").alias("taken"),
        )
        for side in (BID, ASK)
        for notional in notionals
    ]
    slippage_bps = BASIS_POINTS * F.abs(try_divide("spent", "taken") / col("mid") - 1)
    return (
        fills.distinct()
        .select(
            "symbol",
            floor_to("event_time", HOUR_MS).alias("hour"),
            "mid",
            inline(array(*orders)),
        )
        .groupBy("symbol", "hour", "side", "notional")
        .agg(
            count("*").alias("books"),
            avg(col("spent") / col("notional")).alias("mean_fill"),
            avg(slippage_bps).alias("mean_cost_bps"),
        )
        .withColumn("hour", hour_label("hour"))
        .withColumnRenamed("hour", "dt_hour")
    )


def _walk_book_side(side: str, notionals: Sequence[int]) -> Column:
    """Compute a side's total notional (``worth``) and the filled quantity for each order notional in one pass."""

    def accumulate_level(acc: Column, level: Column) -> Column:
        price = level[f"{side}_prices"]
        quantity = level[f"{side}_quantities"]
        fields = [(acc["worth"] + price * quantity).alias("worth")]
        for notional in notionals:
            remaining_quantity = greatest(notional - acc["worth"], lit(0.0)) / price
            fields.append(
                (acc[f"taken_{notional}"] + least(remaining_quantity, quantity)).alias(
                    f"taken_{notional}"
                )
            )
        return struct(*fields)

    field_names = ["worth", *[f"taken_{notional}" for notional in notionals]]
    initial_value = struct(*[lit(0.0).alias(name) for name in field_names])
    return aggregate(
        arrays_zip(f"{side}_prices", f"{side}_quantities"),
        initial_value,
        accumulate_level,
    )
