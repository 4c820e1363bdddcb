"""Ordered per-key operations that avoid sending all rows of a key to one task.

Each operation runs within *buckets*, which are consecutive ranges of the sort order such as hours or slices,
and then merges results across buckets using one or two rows from each.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    get,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    try_add,
    try_subtract,
    when,
)

from tiltbook.execution import checkpoint_df
from tiltbook.functions.clock import HOUR_MS, SECOND_MS, floor_to
from tiltbook.operators.joins import skew_safe_join


def with_adjacent_value(
    df: DataFrame,
    output_col: str,
    value_col: Column | str,
    *,
    keys: Sequence[str],
    bucket: Sequence[str],
    order: Sequence[str],
    following: bool = False,
) -> DataFrame:
    """Add the per-key lag of ``value_col``, or its lead if ``following`` is set, across bucket boundaries.

    Only the first and last row of each bucket are shuffled a second time. A key with a null bucket
    is treated as unsplit, as is every key if ``bucket`` is empty.
    """
    shift_fn = lead if following else lag
    bucket_window = Window.partitionBy(*keys, *bucket).orderBy(*order)
    shifted_df = df.withColumn(output_col, shift_fn(value_col).over(bucket_window))
    if not bucket:
        return shifted_df

    is_first = lag(lit(1)).over(bucket_window).isNull()
    is_last = lead(lit(1)).over(bucket_window).isNull()
    flags = {
        "_on_border": col(bucket[0]).isNotNull() & (is_first | is_last),
        "_looks_out": is_last if following else is_first,
    }
    flagged_df = shifted_df.withColumns(flags)
    cross_bucket_value = shift_fn(value_col).over(
        Window.partitionBy(*keys).orderBy(*order)
    )
    boundary_df = flagged_df.filter("_on_border").withColumn(
        output_col,
        when(col("_looks_out"), cross_bucket_value).otherwise(col(output_col)),
    )
    return flagged_df.filter(~col("_on_border")).unionByName(boundary_df).drop(*flags)


def bucket_by_hour_with_overlap(
    history_df: DataFrame, before: int = 0, after: int = 0
) -> DataFrame:
    """Assign each history row to its ``hour``, and replicate it to an adjacent hour whose margin includes it.

    A window partitioned by symbol and hour can then extend ``before`` or ``after`` milliseconds beyond the
    hour. ``offset`` is the time since the start of ``hour``, and ``is_own`` is false for replicated rows.
    """
    if before + after >= HOUR_MS:
        raise ValueError("the margins must add up to less than an hour")
    start = col("window_start")
    timestamps = [start, try_add(start, lit(before)), try_subtract(start, lit(after))]
    hours = array_distinct(array(*[floor_to(ts, HOUR_MS) for ts in timestamps]))
    bucket_cols = {
        "offset": start - col("hour"),
        "is_own": col("hour").eqNullSafe(floor_to(start, HOUR_MS)),
    }
    return history_df.withColumn("hour", explode(hours)).withColumns(bucket_cols)


def symbol_hour_window(*extra_keys: str) -> WindowSpec:
    """Return a window spec by symbol and ``hour``. Each partition has at most 3,600 rows plus the overlap."""
    return Window.partitionBy("symbol", "hour", *extra_keys).orderBy("offset")


def value_at_offset(seconds: int, column: str = "imbalance") -> Column:
    """Return the value exactly ``seconds`` later (earlier if negative), or null if that second is missing."""
    return F.max(column).over(
        symbol_hour_window().rangeBetween(seconds * SECOND_MS, seconds * SECOND_MS)
    )


def merge_consecutive_runs(
    seconds: DataFrame,
    keys: Sequence[str],
    extra_aggs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each key's consecutive seconds into runs with ``run_start``, ``run_end`` and a count of ``windows``.

    ``extra_aggs`` maps additional columns to functions that support two-stage aggregation, such as ``max`` or ``sum``.
    Runs are computed per hour. Only partial runs that touch an hour boundary are then merged per key.
    """
    aggs = {"run_start": F.min, "run_end": F.max, "windows": F.sum, **extra_aggs}

    def merge_adjacent(runs_df: DataFrame, *extra_keys: str) -> DataFrame:
        # Gaps and islands: runs are contiguous if and only if their end minus the cumulative duration is equal.
        cumulative_ms = (
            F.sum("windows").over(
                Window.partitionBy(*keys, *extra_keys).orderBy("run_start")
            )
            * SECOND_MS
        )
        islands = runs_df.withColumn("chain", col("run_end") - cumulative_ms).groupBy(
            *keys, *extra_keys, "chain"
        )
        return islands.agg(
            *[agg_fn(name).alias(name) for name, agg_fn in aggs.items()]
        ).drop(*extra_keys, "chain")

    start = col("window_start")
    run_cols = {
        "run_start": start,
        "run_end": start + SECOND_MS,
        "windows": lit(1),
        "hour": floor_to(start, HOUR_MS),
    }
    runs_df = merge_adjacent(seconds.withColumns(run_cols), "hour")
    on_boundary = (col("run_start") % HOUR_MS == 0) | (col("run_end") % HOUR_MS == 0)
    return runs_df.filter(~on_boundary).unionByName(
        merge_adjacent(runs_df.filter(on_boundary))
    )


def collect_hourly_values(history_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collect windows into a time-ordered ``values`` array per symbol and end ``hour``, and checkpoint the result.

    Each element is a struct of ``window_end`` and ``columns``. An array has at most 3,600 elements.
    """
    values = sort_array(collect_list(struct("window_end", *columns))).alias("values")
    return checkpoint_df(
        history_df.groupBy("symbol", floor_to("window_end", HOUR_MS).alias("hour")).agg(
            values
        )
    )


def forward_fill_hourly_values(probe_df: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Return ``values`` for each symbol and ``hour`` in ``probe_df``, prepending the last value before that hour."""
    last_df = hourly_df.select("symbol", "hour", element_at("values", -1).alias("last"))
    hours = last_df.unionByName(
        probe_df.select("symbol", "hour", lit(True).alias("asked")),
        allowMissingColumns=True,
    )
    preceding_window = (
        Window.partitionBy("symbol")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    filled_df = (
        hours.groupBy("symbol", "hour")
        .agg(F.max("last").alias("last"), bool_or("asked").alias("asked"))
        .withColumn(
            "carried", array_compact(array(F.max("last").over(preceding_window)))
        )
        .filter("asked")
    )
    values = coalesce(concat("carried", "values"), col("carried"))
    return filled_df.join(hourly_df, ["symbol", "hour"], "left").select(
        "symbol", "hour", values.alias("values")
    )


def join_as_of(
    df: DataFrame,
    history_df: DataFrame,
    time_col: str,
    columns: Sequence[str],
    salt_col: str,
) -> DataFrame:
    """Add ``window_end`` and ``columns`` from the symbol's latest window ending at or before each row's ``time_col``.

    The added columns are null if no window matches. ``df`` is checkpointed, and each row binary-searches the values
    of its own hour. Rows of a skewed symbol and hour are salted by ``salt_col``.
    """
    df = checkpoint_df(df.withColumn("hour", floor_to(time_col, HOUR_MS)))
    lookup_df = forward_fill_hourly_values(
        df, collect_hourly_values(history_df, columns)
    )
    joined_df = skew_safe_join(df, lookup_df, ["symbol", "hour"], salt_col, "left")
    matched_value = get("values", as_of_index(col(time_col)))
    return joined_df.withColumn("answer", matched_value).select(
        *df.drop("hour").columns, "answer.*"
    )


def as_of_index(time_col: Column) -> Column:
    """Binary-search an hour's ``values`` for the last index with ``window_end <= time_col``, or -1 if there is none."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get("values", index + step)["window_end"] <= time_col, index + step
        ).otherwise(index)

    steps = [
        1 << bit for bit in reversed(range((HOUR_MS // SECOND_MS + 1).bit_length()))
    ]
    return aggregate(lit(steps), lit(-1), advance)
