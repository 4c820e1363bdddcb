"""Range-partition skewed keys into slices that can be processed in parallel.

A window partitioned by key sends all rows of a key to one task. Here, a key that exceeds the target slice
size is split at quantiles of its order column. The target size is a quarter of an average shuffle
partition, so there are at most four boundaries per shuffle partition, regardless of data size.
This bound makes them safe to collect and broadcast. As in range partitioning, the quantiles come from
a sample. Sampling only affects how balanced the slices are: results are the same for any boundaries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    get,
    greatest,
    lit,
    percentile_approx,
    when,
)

from tiltbook.execution import get_shuffle_partitions

# Keys with fewer rows than this session setting are not split: merging the slices would cost more than it saves.
MIN_SLICE_ROWS = "spark.tiltbook.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 40_000
_SAMPLED_ROWS_PER_SLICE = 200


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for a table's skewed keys. ``cuts`` has one row per skewed key, or is None if there are none.

    ``partitions`` is the partition count for the slices and unsplit keys, or None to let Spark decide.
    """

    keys: tuple[str, ...]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    partitions: int | None = None

    @property
    def any_cut(self) -> bool:
        """Whether any key is split, so that results must be merged across slices."""
        return self.cuts is not None

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns to add to window or shuffle keys to identify a single slice."""
        return ("slice",) if self.any_cut else ()

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition so that the rows of each slice or unsplit key are in one partition."""
        partition_cols = [*self.keys, *self.columns]
        return (
            df.repartition(self.partitions, *partition_cols)
            if self.partitions
            else df.repartition(*partition_cols)
        )

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows of unsplit keys and the rows of skewed keys as separate DataFrames."""
        skewed_keys = broadcast(self.cuts.select(*self.keys))
        return df.join(skewed_keys, list(self.keys), "left_anti"), df.join(
            skewed_keys, list(self.keys), "left_semi"
        )

    def assign(self, df: DataFrame, order_col: Column) -> DataFrame:
        """Add each row's zero-based ``slice`` and its key's ``last_slice``; both are null for unsplit keys."""
        if not self.any_cut:
            return assign_single_slice(df)
        joined_df = df.join(broadcast(self.cuts), list(self.keys), "left")
        sliced_df = _assign_slice_index(
            joined_df, col("cuts"), self.most_cuts, order_col
        )
        last = array_size("cuts")
        return sliced_df.withColumns(
            {"slice": when(last > 0, col("slice")), "last_slice": last}
        ).drop("cuts")


def assign_single_slice(df: DataFrame) -> DataFrame:
    """Add null ``slice`` and ``last_slice`` columns, as ``Slices.assign`` does for unsplit keys."""
    return df.withColumns(dict.fromkeys(("slice", "last_slice"), lit(None).cast("int")))


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    num_partitions: int | None = None,
) -> Slices:
    """Find skewed keys and their slice boundaries. Reads only ``order_col`` and the keys, which must not be null.

    If ``num_partitions`` exceeds the session's shuffle partition count, keys are split more finely to match.
    """
    spark, keys = df.sparkSession, tuple(keys)
    max_slices = _max_slice_count(spark, num_partitions)
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS)))
    counts_df = df.groupBy(*keys).count().filter(col("count") > min_rows)
    top_keys = counts_df.orderBy(desc("count")).limit(max_slices).collect()
    slice_rows = (
        math.ceil(max(min_rows / 4, df.count() / max_slices)) if top_keys else min_rows
    )
    splits = [
        r.asDict() | {"pieces": math.ceil(r["count"] / slice_rows)}
        for r in top_keys
        if r["count"] > slice_rows
    ]
    if not splits:
        return Slices(keys, partitions=num_partitions)

    skewed_keys = spark.createDataFrame(pa.Table.from_pylist(splits))
    max_key_slices = splits[0]["pieces"]
    boundaries = expr(
        f"transform(sequence(1, pieces - 1), n -> quantiles[n * {max_key_slices} div pieces - 1])"
    )
    boundaries_df = (
        _sample(df.select(*keys, order_col), slice_rows)
        .join(broadcast(skewed_keys), list(keys))
        .groupBy(*keys, "pieces")
        .agg(_quantiles(order_col, max_key_slices).alias("quantiles"))
        .select(*keys, array_distinct(boundaries).alias("cuts"))
    )
    # Quantiles are approximate, so materialize them: every use of the plan must see the same boundaries.
    return Slices(
        keys,
        spark.createDataFrame(boundaries_df.toArrow()),
        max_key_slices - 1,
        num_partitions,
    )


def with_preceding_max(
    df: DataFrame, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of ``value_col`` over all preceding rows, ordered globally by ``order_col``.

    ``df`` is read several times and should be materialized. Both columns must be ``bigint`` and ``order_col`` unique.
    """
    max_slices = _max_slice_count(df.sparkSession)
    quantiles_df = _sample(df, df.count() // max_slices).agg(
        _quantiles(order_col, max_slices)
    )
    boundaries = sorted(set(quantiles_df.first()[0] or [0]))
    sliced_df = _assign_slice_index(
        df, _long_array(boundaries), len(boundaries), col(order_col)
    )
    max_by_slice = dict(sliced_df.groupBy("slice").agg(F.max(value_col)).collect())
    prefix_maxima = accumulate(
        (max_by_slice.get(index) for index in range(-1, len(boundaries))),
        _null_safe_max,
    )
    preceding_window = (
        Window.partitionBy("slice")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_max = greatest(
        F.max(value_col).over(preceding_window),
        get(_long_array(list(prefix_maxima)), "slice"),
    )
    return sliced_df.withColumn(output_col, running_max).drop("slice")


def split_at_median(df: DataFrame, order_col: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those at or below the approximate median of ``order_col`` and those above it."""
    median = df.agg(percentile_approx(order_col, 0.5, 100)).first()[0]
    return df.filter(col(order_col) <= median), df.filter(col(order_col) > median)


def _max_slice_count(spark: SparkSession, num_partitions: int | None = None) -> int:
    return 4 * max(get_shuffle_partitions(spark), num_partitions or 0)


def _sample(df: DataFrame, slice_rows: int) -> DataFrame:
    return df.sample(
        _SAMPLED_ROWS_PER_SLICE / max(slice_rows, _SAMPLED_ROWS_PER_SLICE), seed=0
    )


def _quantiles(order_col: str, num_slices: int) -> Column:
    fractions = ", ".join(f"{index / num_slices!r}D" for index in range(1, num_slices))
    return expr(
        f"percentile_approx(`{order_col}`, array({fractions}), {20 * num_slices})"
    )


def _assign_slice_index(
    df: DataFrame, boundaries: Column, max_boundaries: int, order_col: Column
) -> DataFrame:
    """Add ``slice``, the number of boundaries at or below ``order_col``, using binary search."""
    df = df.withColumn("slice", lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = col("slice") + (1 << bit)
        reaches_boundary = coalesce(
            get(boundaries, candidate - 1) <= order_col, lit(False)
        )
        df = df.withColumn(
            "slice", when(reaches_boundary, candidate).otherwise(col("slice"))
        )
    return df


def _long_array(values: Sequence[int | None]) -> Column:
    literals = ", ".join("null" if value is None else str(value) for value in values)
    return expr(f"cast(array({literals}) as array<bigint>)")


def _null_safe_max(left: int | None, right: int | None) -> int | None:
    return max((value for value in (left, right) if value is not None), default=None)
