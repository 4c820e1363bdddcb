"""Feed latency and volume reports. Each runs in one pass and shuffles mergeable sketches instead of rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    substring_index,
    try_subtract,
    unix_millis,
)

from tiltbook.functions.clock import DAY_MS, HOUR_MS, day_label, floor_to, hour_label
from tiltbook.operators.imbalance import ALLOWED_LATENESS
from tiltbook.operators.levels import entries
from tiltbook.operators.sequencing import filter_well_formed_diffs

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def feed_latency(
    diffs: DataFrame,
    quantiles: Mapping[str, float] = LATENCY_QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute latency statistics per arrival hour, including the number of diffs exceeding the allowed lateness."""
    received_ms = unix_millis("received_at")
    latencies = diffs.filter(col("event_time").isNotNull()).select(
        floor_to(received_ms, HOUR_MS).alias("hour"),
        try_subtract(received_ms, "event_time").alias("latency"),
    )
    hourly_stats = latencies.groupBy("hour").agg(
        count("*").alias("diffs"),
        count_if(col("latency") > ALLOWED_LATENESS).alias("over_2s"),
        F.max("latency").alias("max_ms"),
        percentile_approx(
            "latency", list(quantiles.values()), round(1 / rank_error)
        ).alias("values"),
    )
    quantile_cols = [
        get("values", index).alias(name) for index, name in enumerate(quantiles)
    ]
    return hourly_stats.select(
        hour_label("hour").alias("dt_hour"),
        "diffs",
        "over_2s",
        "max_ms",
        *quantile_cols,
    )


def distinct_levels(diffs: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Estimate the distinct price levels updated per symbol, daily and overall. The default error is about 1%."""
    daily_sketches = (
        _explode_level_updates(diffs)
        .groupBy("symbol", floor_to("event_time", DAY_MS).alias("day"))
        .agg(
            count("*").alias("entries"),
            hll_sketch_agg("level", sketch_bits).alias("sketch"),
        )
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        daily_sketches.groupingSets([["symbol", "day"], ["symbol"]], "symbol", "day")
        .agg(F.sum("entries").alias("entries"), estimate.alias("distinct_levels"))
        .select(
            "symbol",
            coalesce(day_label("day"), lit("all")).alias("period"),
            "entries",
            "distinct_levels",
        )
    )


def busiest_levels(diffs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find price levels with at least ``min_share`` of their symbol's updates, using a frequent-items sketch.

    The sketch never undercounts, so there are no false negatives. It overcounts by less than a fifth of ``min_share``.
    """
    top_k = round(2 / min_share)
    sketch = expr(f"approx_top_k(level, {top_k}, {10 * top_k})")
    return (
        _explode_level_updates(diffs)
        .groupBy("symbol")
        .agg(count("*").alias("symbol_entries"), sketch.alias("busiest"))
        .select("symbol", "symbol_entries", inline("busiest"))
        .filter(col("count") >= min_share * col("symbol_entries") - 1e-9)
        .select(
            "symbol",
            substring_index("item", " ", 1).alias("side"),
            substring_index("item", " ", -1).alias("price"),
            "symbol_entries",
            col("count").alias("level_entries"),
        )
    )


def _explode_level_updates(diffs: DataFrame) -> DataFrame:
    """Return one row per level update in each well-formed diff, whether or not the diff was applied."""
    return entries(filter_well_formed_diffs(diffs)).withColumn(
        "level", concat_ws(" ", "side", "price")
    )
