"""Summary statistics for the imbalance history, which has at most one row per symbol and second."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    get,
    lit,
    percentile_approx,
    row_number,
    stddev_samp,
    when,
)

from tiltbook.execution import checkpoint_df
from tiltbook.functions.clock import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    day_label,
    floor_to,
    hour_label,
)
from tiltbook.operators.timeline import with_adjacent_value

ALERT_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def period_statistics(history: DataFrame) -> DataFrame:
    """Aggregate each symbol's imbalance and depth by hour, by day and over the full history."""
    periods_df = history.withColumns(
        {
            "day": floor_to("window_start", DAY_MS),
            "hour": floor_to("window_start", HOUR_MS),
        }
    )
    aggregations = {
        "windows": count("*"),
        "mean_imbalance": avg("imbalance"),
        "min_imbalance": F.min("imbalance"),
        "max_imbalance": F.max("imbalance"),
        "stddev_imbalance": stddev_samp("imbalance"),
        "bid_heavy_share": avg((col("imbalance") > 0).cast("double")),
        "mean_depth": avg(col("weighted_bids") + col("weighted_asks")),
    }
    grouped = periods_df.groupingSets(
        [["symbol", "hour"], ["symbol", "day"], ["symbol"]], "symbol", "day", "hour"
    )
    grain = (
        when(col("hour").isNotNull(), "hour")
        .when(col("day").isNotNull(), "day")
        .otherwise("all")
    )
    period = coalesce(hour_label("hour"), day_label("day"), lit("all"))
    stats_df = grouped.agg(*[expr.alias(name) for name, expr in aggregations.items()])
    return stats_df.select(
        "symbol", grain.alias("grain"), period.alias("period"), *aggregations
    )


def imbalance_quantiles(
    history: DataFrame,
    quantiles: Mapping[str, float] = ALERT_QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate imbalance quantiles per symbol, daily and overall, for setting alert thresholds."""
    dated_df = history.withColumn("day", floor_to("window_start", DAY_MS))
    approx_quantiles = percentile_approx(
        "imbalance", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        dated_df.groupingSets([["symbol", "day"], ["symbol"]], "symbol", "day")
        .agg(count("*").alias("windows"), approx_quantiles.alias("values"))
        .select(
            "symbol",
            coalesce(day_label("day"), lit("all")).alias("period"),
            "windows",
            *[get("values", index).alias(name) for index, name in enumerate(quantiles)],
        )
    )


def most_imbalanced_symbols(
    history: DataFrame, top_k: int = 5, min_windows: int = 10
) -> DataFrame:
    """Return the ``top_k`` symbols by mean absolute imbalance in each hour."""
    # Round so that the ranking does not depend on floating-point summation order.
    rank_window = Window.partitionBy("hour").orderBy(
        F.round("lopsidedness", 9).desc(), "symbol"
    )
    return (
        history.groupBy(floor_to("window_start", HOUR_MS).alias("hour"), "symbol")
        .agg(count("*").alias("windows"), avg(F.abs("imbalance")).alias("lopsidedness"))
        .filter(col("windows") >= min_windows)
        .withColumn("symbol_rank", row_number().over(rank_window))
        .filter(col("symbol_rank") <= top_k)
        .select(
            hour_label("hour").alias("dt_hour"),
            "symbol_rank",
            "symbol",
            "windows",
            "lopsidedness",
        )
    )


def missing_seconds(history: DataFrame) -> DataFrame:
    """Find gaps in each symbol's history and flag those during which the whole job was down.

    A gap is bounded by rows of its symbol, so it is a job-wide outage if and only if the combined
    history of all symbols, represented here by a null symbol, has an identical gap.
    """
    bounds_df = checkpoint_df(history.select("symbol", "window_start", "window_end"))
    combined_df = bounds_df.unionByName(
        bounds_df.drop("symbol").distinct(), allowMissingColumns=True
    )
    lagged_df = with_adjacent_value(
        combined_df.withColumn("hour", floor_to("window_start", HOUR_MS)),
        "gap_start",
        "window_end",
        keys=["symbol"],
        bucket=["hour"],
        order=["window_start"],
    )
    gaps_df = lagged_df.withColumnRenamed("window_start", "gap_end").filter(
        col("gap_start") < col("gap_end")
    )
    is_outage = bool_or(col("symbol").isNull()).over(
        Window.partitionBy("gap_start", "gap_end")
    )
    gap_seconds = F.round(
        col("gap_end") / SECOND_MS - col("gap_start") / SECOND_MS
    ).cast("bigint")
    return gaps_df.select(
        "symbol",
        "gap_start",
        "gap_end",
        gap_seconds.alias("missing_seconds"),
        is_outage.alias("job_down"),
    ).filter(col("symbol").isNotNull())
