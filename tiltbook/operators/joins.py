"""Skew-safe joins between a table with hot keys and a lookup table with one or a few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tiltbook.execution import checkpoint_df, get_shuffle_partitions, spread

# Spark config keys: the maximum rows to broadcast, and the target rows per task for a single join key.
MAX_BROADCAST_ROWS = "spark.tiltbook.maxBroadcastRows"
HOT_KEY_ROWS = "spark.tiltbook.hotKeyRows"
_DEFAULT_MAX_BROADCAST_ROWS = 500_000
_DEFAULT_HOT_KEY_ROWS = 100_000
_MAX_BROADCAST_BYTES = 32 << 20


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join without shuffling all rows of a hot key to one partition.

    ``lookup_df`` is checkpointed and its size is checked. If it is within the row and byte limits, it is
    broadcast and ``df`` is not shuffled. Otherwise this falls back to ``salted_join``.
    """
    lookup_df = checkpoint_df(lookup_df)
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, salt_col, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
    fan_out: int = 1,
) -> DataFrame:
    """Perform a shuffle join that salts each hot key with a hash of the ``salt_col`` column of ``df``.

    Only lookup rows for hot keys are replicated, once per salt bucket. The number of hot keys is capped at the
    partition count to bound their broadcast; any other key is smaller than an average partition. If each row expands
    to up to ``fan_out`` rows after the join, key sizes are scaled by that factor and small partitions are not coalesced.
    """
    keys = list(keys)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    rows_per_task = (
        int(df.sparkSession.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))
        / fan_out
    )
    hot_key_counts = (
        df.groupBy(*keys)
        .count()
        .filter(col("count") > rows_per_task)
        .orderBy(desc("count"), *keys)
    )
    num_buckets = least(ceil(col("count") / rows_per_task), lit(num_partitions)).cast(
        "int"
    )
    hot_keys = broadcast(
        checkpoint_df(
            hot_key_counts.limit(num_partitions).select(
                *keys, num_buckets.alias("_parts")
            )
        )
    )

    num_buckets = coalesce("_parts", lit(1))
    salted_df = df.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(F.hash(salt_col), num_buckets)
    )
    replicated_df = lookup_df.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    if fan_out > 1:
        salted_df = spread(salted_df, *keys, "_salt")
    return (
        salted_df.drop("_parts")
        .join(replicated_df.drop("_parts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast row and byte limits. Triggers one scan of ``df``."""
    max_rows = int(
        df.sparkSession.conf.get(MAX_BROADCAST_ROWS, str(_DEFAULT_MAX_BROADCAST_ROWS))
    )
    row_count, size_bytes = df.agg(
        count("*"), F.sum(sum(map(_estimate_field_bytes, df.schema.fields)))
    ).first()
    return row_count <= max_rows and (size_bytes or 0) <= _MAX_BROADCAST_BYTES


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field value's size in bytes, using the string representation for nested types."""
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, StringType | BinaryType
    ):
        return lit(8)
    return (
        coalesce(octet_length(col(field.name).cast("string")), lit(0)).cast("long") + 8
    )
