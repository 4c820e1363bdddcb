"""Size-balanced sharding using histogram sort (Kale and Krishnan, ICPP 1993).

Each pass computes exact cumulative byte counts at candidate split points, reading only keys and sizes. The next pass
refines only the buckets with an unresolved boundary. Full rows are shuffled once, after the splitters are known.
"""

import math
from bisect import bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    octet_length,
    row_number,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tiltbook.execution import checkpoint_df, get_shuffle_partitions
from tiltbook.llm.columns import array_literal, find_range_index, unique_column_name

_BITS_PER_PASS = 8
_ID_MASK = (1 << 24) - 1
_MAX_KEY = (1 << 63) - 1
# Each shard is sorted as several range partitions, so task size does not grow with shard size.
# Range sizes may deviate from their target by the fraction _RANGE_TOLERANCE.
_MAX_RANGE_BYTES = 1 << 30
_RANGE_TOLERANCE = 0.1


class SplitCandidate(NamedTuple):
    """A candidate boundary, with the exact byte and row counts of all lower keys."""

    key: int
    bytes_below: int
    rows_below: int


class SplitTarget(NamedTuple):
    """The target byte count below a splitter and the allowed deviation in bytes."""

    bytes_below: float
    slack: float


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and a consecutive ``slot`` within that shard to ``docs``.

    The size is the text's UTF-8 byte length plus 1, so null or empty text has size 1. Shards are ranges of ``key``, a
    deterministic long that defaults to ``content_key``. Each boundary is within ``tolerance`` (a fraction of the shard
    size) of its target, or as close as possible without splitting a key. A shard next to a very large text may be empty.

    Null keys are treated as 0. Slots are ordered by key, then ``doc_id``, and duplicate rows get consecutive slots. All
    rows are returned, and existing columns with the same names as the new ones are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "range")
    key = zeroifnull((content_key() if key is None else key).cast("long"))
    keyed_df = docs.withColumns(
        {key_col: key, "size": zeroifnull(octet_length("text")).cast("long") + 1}
    )
    sizes_df = checkpoint_df(keyed_df.select(col(key_col).alias("key"), "size"))

    total_bytes = sizes_df.agg(zeroifnull(F.sum("size"))).first()[0]
    ranges_per_shard = math.ceil(
        max(get_shuffle_partitions(docs.sparkSession), total_bytes / _MAX_RANGE_BYTES)
        / num_shards
    )
    num_ranges = num_shards * ranges_per_shard
    byte_tolerances = (
        total_bytes / num_shards * tolerance,
        total_bytes / num_ranges * _RANGE_TOLERANCE,
    )
    targets = [
        SplitTarget(
            total_bytes * i / num_ranges, byte_tolerances[i % ranges_per_shard > 0]
        )
        for i in range(1, num_ranges)
    ]
    splitters = find_splitters(sizes_df, targets) if total_bytes else []

    range_id = col(range_col)
    shard = floor(range_id / ranges_per_shard).cast("int")
    row_offsets = array_literal(
        [0, *[splitter.rows_below for splitter in splitters]], "long"
    )
    row_index = (
        row_number().over(Window.partitionBy(range_id).orderBy(key_col, "doc_id")) - 1
    )
    return (
        keyed_df.withColumn(
            range_col,
            find_range_index(
                col(key_col), [splitter.key for splitter in splitters], "long"
            ),
        )
        .repartitionById(num_ranges, range_id)
        .withColumns(
            {
                "shard": shard,
                "slot": row_offsets[range_id]
                - row_offsets[shard * ranges_per_shard]
                + row_index,
            }
        )
        .drop(key_col, range_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new Parquet table partitioned by shard, with files and rows in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def content_key() -> Column:
    """Return a hash key that randomizes document order while keeping identical texts adjacent.

    The low bits come from ``doc_id``, so identical texts can still be split across shards when needed for balance.
    """
    return (
        xxhash64("text")
        .bitwiseAND(~_ID_MASK)
        .bitwiseOR(xxhash64("doc_id").bitwiseAND(_ID_MASK))
    )


def find_splitters(
    sizes_df: DataFrame, targets: list[SplitTarget]
) -> list[SplitCandidate]:
    """Return one splitter per target, sorted by ``key``. Targets must be below the total ``size`` of ``sizes_df``."""
    splitters: list[SplitCandidate] = []
    active_df = sizes_df
    active_buckets = {0: SplitCandidate(0, 0, 0)}
    parent_bucket = lit(0).cast("long")
    for shift in range(64 - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        if not targets:
            break
        bucket = shiftright("key", shift)
        histogram = _count_cells(active_df, parent_bucket, bucket, active_buckets)
        unresolved_targets, active_buckets = [], {}
        for target in targets:
            low, high = histogram[
                bisect_right(
                    histogram,
                    target.bytes_below,
                    key=lambda bounds: bounds[0].bytes_below,
                )
                - 1
            ]
            candidates = [
                candidate for candidate in (low, high) if candidate.key <= _MAX_KEY
            ]
            deviation, nearest = min(
                (abs(candidate.bytes_below - target.bytes_below), candidate)
                for candidate in candidates
            )
            if deviation <= target.slack or high.key - low.key == 1:
                splitters.append(nearest)
            else:
                unresolved_targets.append(target)
                active_buckets[low.key >> shift] = low
        targets = unresolved_targets
        parent_bucket = bucket
        active_df = sizes_df.filter(bucket.isin(list(active_buckets)))
    return sorted(splitters)


def _count_cells(
    sizes_df: DataFrame,
    parent_bucket: Column,
    bucket: Column,
    parent_starts: dict[int, SplitCandidate],
) -> list[tuple[SplitCandidate, SplitCandidate]]:
    """Return the bounds of each non-empty bucket in key order, accumulating counts from ``parent_starts``."""
    bucket_stats = sizes_df.groupBy(parent_bucket.alias("parent"), bucket.alias("cell"))
    bucket_stats = bucket_stats.agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*")
    )
    histogram = []
    running_totals = dict(parent_starts)
    for parent_id, _, min_key, max_key, num_bytes, num_rows in sorted(
        bucket_stats.collect()
    ):
        low = running_totals[parent_id]._replace(key=min_key)
        running_totals[parent_id] = SplitCandidate(
            max_key + 1, low.bytes_below + num_bytes, low.rows_below + num_rows
        )
        histogram.append((low, running_totals[parent_id]))
    return histogram
