"""Backtest an imbalance trading strategy, net of spread costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    get,
    lag,
    last,
    lead,
    max_by,
    min_by,
    signum,
    when,
    zeroifnull,
)

from tiltbook.functions.clock import DAY_MS, floor_to
from tiltbook.operators.events import filter_quoted_events
from tiltbook.operators.imbalance import select_latest_per_window, with_measures


def backtest(events: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Compute daily trades, equity and maximum drawdown per symbol, going long or short one unit on the last signal.

    The latest quote in each second sets the target position if its absolute imbalance reaches ``threshold``. The trade
    executes at the next quote's best bid or ask. Each day starts flat with cash equal to its first mid price, and ends
    flat. Only one quote per second is sorted, so each (symbol, day) window partition has at most 86,400 rows.
    """
    best_prices = {"bid": get("bid_prices", 0), "ask": get("ask_prices", 0)}
    books = select_latest_per_window(
        with_measures(filter_quoted_events(events)).withColumns(best_prices),
        [*best_prices, "mid", "imbalance"],
    )
    daily_window = Window.partitionBy("symbol", "day_start").orderBy("window_start")
    cumulative_window, prior_window = (
        daily_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )

    signal = when(F.abs("imbalance").between(threshold, 1), signum("imbalance"))
    is_last = lead("window_start").over(daily_window).isNull()
    trade_value = col("bought") * when(col("bought") > 0, col("ask")).otherwise(
        col("bid")
    )
    cash = first("mid").over(cumulative_window) - F.sum(trade_value).over(
        cumulative_window
    )
    return (
        books.withColumn("day_start", floor_to("window_start", DAY_MS))
        .withColumn(
            "position",
            zeroifnull(
                when(~is_last, last(signal, ignorenulls=True).over(prior_window))
            ),
        )
        .withColumn(
            "bought", col("position") - lag("position", 1, 0).over(daily_window)
        )
        .withColumn("equity", cash + col("position") * col("mid"))
        .withColumn("drawdown", F.max("equity").over(cumulative_window) - col("equity"))
        .groupBy("symbol", "day_start")
        .agg(
            count("*").alias("books"),
            count_if(col("bought") != 0).alias("trades"),
            min_by("mid", "window_start").alias("start_equity"),
            max_by("equity", "window_start").alias("end_equity"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )
