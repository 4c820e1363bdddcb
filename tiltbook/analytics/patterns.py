"""Time-series patterns in each symbol's imbalance history.

Windows over the history are partitioned by symbol and hour, so no task processes a symbol's full history.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    inline,
    lead,
    lit,
    max_by,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from tiltbook.execution import checkpoint_df
from tiltbook.functions.clock import HOUR_MS, SECOND_MS
from tiltbook.functions.numbers import correlation
from tiltbook.operators.joins import skew_safe_join
from tiltbook.operators.timeline import (
    merge_consecutive_runs,
    bucket_by_hour_with_overlap,
    value_at_offset,
    symbol_hour_window,
)

# After this many halvings, even the largest double underflows to zero.
_HALVINGS_TO_ZERO = 2100


def rolling_scores(
    history: DataFrame, seconds: int = 60, min_rows: int = 30, z_threshold: float = 3.0
) -> DataFrame:
    """Compute each row's z-score against its symbol's preceding ``seconds`` and flag spikes."""
    baseline_window = symbol_hour_window().rangeBetween(
        -seconds * SECOND_MS, -SECOND_MS
    )
    baseline_df = bucket_by_hour_with_overlap(
        history, before=seconds * SECOND_MS
    ).withColumns(
        {
            "baseline_rows": count("*").over(baseline_window),
            "baseline_mean": avg("imbalance").over(baseline_window),
            "deviation": stddev_samp("imbalance").over(baseline_window),
        }
    )
    has_valid_baseline = (col("baseline_rows") >= min_rows) & (col("deviation") >= 1e-6)
    z_score = when(
        has_valid_baseline, (col("imbalance") - col("baseline_mean")) / col("deviation")
    )
    return baseline_df.filter("is_own").select(
        "symbol",
        "window_start",
        "imbalance",
        "baseline_rows",
        "baseline_mean",
        z_score.alias("z_score"),
        (F.abs(z_score) >= z_threshold).eqNullSafe(True).alias("is_spike"),
    )


def pressure_runs(history: DataFrame) -> DataFrame:
    """Group consecutive seconds with the same ``bid_heavy`` flag into runs, with their peak absolute imbalance."""
    flagged_df = history.withColumns(
        {"bid_heavy": col("imbalance") > 0, "peak": F.abs("imbalance")}
    )
    runs_df = merge_consecutive_runs(
        flagged_df, ["symbol", "bid_heavy"], {"peak": F.max}
    )
    return runs_df.select(
        "symbol", "run_start", "run_end", "bid_heavy", "windows", "peak"
    )


def autocorrelation(
    history: DataFrame, lags: Sequence[int] = (1, 2, 5, 10, 30, 60), min_pairs: int = 10
) -> DataFrame:
    """Compute the autocorrelation of each symbol's imbalance at ``lags``, given as exact offsets in seconds."""
    lag_structs = [
        struct(lit(lag).alias("lag_seconds"), value_at_offset(lag).alias("later"))
        for lag in lags
    ]
    return (
        bucket_by_hour_with_overlap(history, after=max(lags) * SECOND_MS)
        .withColumn("by_lag", array(*lag_structs))
        .filter("is_own")
        .select("symbol", "imbalance", inline("by_lag"))
        .filter(col("later").isNotNull())
        .groupBy("symbol", "lag_seconds")
        .agg(
            count("*").alias("pairs"),
            correlation("imbalance", "later").alias("correlation"),
        )
        .filter(col("pairs") >= min_pairs)
    )


def similar_patterns(history: DataFrame, length: int = 10, top_k: int = 3) -> DataFrame:
    """Find the nearest earlier matches to each symbol's latest ``length`` seconds, and the imbalance after each."""
    pattern = array(
        *[lead("imbalance", step).over(symbol_hour_window()) for step in range(length)]
    )
    series_df = checkpoint_df(history.select("symbol", "window_start", "imbalance"))
    bucketed_df = bucket_by_hour_with_overlap(series_df, after=length * SECOND_MS)
    last_start = lead("window_start", length - 1).over(symbol_hour_window())
    candidates_df = bucketed_df.withColumn(
        "is_whole", last_start - col("window_start") == (length - 1) * SECOND_MS
    )
    patterns_df = (
        candidates_df.withColumns(
            {"pattern": pattern, "next_imbalance": value_at_offset(length)}
        )
        .filter(col("is_own") & col("is_whole"))
        .select(
            "symbol",
            col("window_start").alias("match_start"),
            "pattern",
            "next_imbalance",
        )
    )
    probes_df = patterns_df.groupBy("symbol").agg(
        F.max("match_start").alias("probe_start"),
        array(
            *[max_by(get("pattern", step), "match_start") for step in range(length)]
        ).alias("probe"),
    )
    distance = sqrt(
        expr(" + ".join(f"pow(pattern[{i}] - probe[{i}], 2)" for i in range(length)))
    )
    rank_window = Window.partitionBy("symbol").orderBy(
        F.round("distance", 9), "match_start"
    )
    return (
        skew_safe_join(patterns_df, probes_df, ["symbol"], "match_start")
        .filter(col("match_start") + length * SECOND_MS <= col("probe_start"))
        .withColumn("distance", distance)
        .withColumn("match_rank", row_number().over(rank_window))
        .filter(col("match_rank") <= top_k)
        .select(
            "symbol",
            "match_rank",
            "probe_start",
            "match_start",
            "distance",
            "next_imbalance",
        )
    )


def smoothed_imbalance(
    history: DataFrame,
    half_life: int = 10 * SECOND_MS,
    reset_after: int = 300 * SECOND_MS,
) -> DataFrame:
    """Compute a time-based exponential moving average that resets after a gap longer than ``reset_after``.

    The recurrence unrolls into a sum of terms that decay with age. Within an hour, this is computed as a
    running sum of terms decayed to the end of the hour. Each hour's total is then carried forward into
    later hours until it underflows to zero.
    """
    if half_life < 4 * SECOND_MS:
        raise ValueError(
            "with a half-life under four seconds, an hour of decay is beyond double precision"
        )
    offset = col("offset")

    def decay(millis: Column) -> Column:
        return F.pow(0.5, millis / half_life)

    gap_ms = offset - F.lag(offset).over(symbol_hour_window())
    is_reset = col("pause").isNull() | (col("pause") > reset_after)
    hour_end_decay = decay(HOUR_MS - offset)
    term = (
        when(is_reset, 1.0).otherwise(1 - decay(col("pause")))
        * col("imbalance")
        * hour_end_decay
    )
    terms_df = (
        bucket_by_hour_with_overlap(history, before=reset_after)
        .withColumn("pause", gap_ms)
        .filter("is_own")
        .withColumns(
            {"term": term, "restarts": count_if(is_reset).over(symbol_hour_window())}
        )
        .withColumn("total", F.sum("term").over(symbol_hour_window("restarts")))
    )

    def accumulate_carryover(acc: Column, hour: Column) -> Column:
        return hour["total"] + when(
            hour["restarts"] == 0, acc * decay(lit(HOUR_MS))
        ).otherwise(0.0)

    lookback_hours = math.ceil(_HALVINGS_TO_ZERO * half_life / HOUR_MS)
    lookback_window = (
        Window.partitionBy("symbol").orderBy("hour").rowsBetween(-lookback_hours, -1)
    )
    carryover_df = (
        terms_df.groupBy("symbol", "hour")
        .agg(
            max_by("total", offset).alias("total"), F.max("restarts").alias("restarts")
        )
        .withColumn(
            "earlier", collect_list(struct("total", "restarts")).over(lookback_window)
        )
        .select(
            "symbol",
            "hour",
            aggregate("earlier", lit(0.0), accumulate_carryover).alias("carried"),
        )
    )
    carryover = when(col("restarts") == 0, col("carried") * decay(offset)).otherwise(
        0.0
    )
    smoothed = when(is_reset, col("imbalance")).otherwise(
        col("total") / hour_end_decay + carryover
    )
    joined_df = terms_df.join(carryover_df, ["symbol", "hour"])
    return joined_df.select(
        "symbol", "window_start", "imbalance", smoothed.alias("smoothed")
    )
