"""Window results stored as typed Parquet tables, partitioned by window start hour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    sha2,
    struct,
    when,
)

from tiltbook.execution import cached, spread
from tiltbook.functions.clock import hour_label
from tiltbook.schemas import WINDOWS, WINDOW_COLUMNS
from tiltbook.sources.files import Folder
from tiltbook.sources.sinks import overwrite_partitions

_PATH_SAFE_SYMBOL_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_.-]{0,99}\z"


def write_hourly_table(windows: DataFrame, path: str) -> None:
    """Write windows, including any extra columns, overwriting the affected hourly partitions."""
    by_hour = windows.withColumn("dt_hour", hour_label("window_start")).hint(
        "rebalance", "dt_hour"
    )
    sorted_windows = by_hour.sortWithinPartitions("dt_hour", "symbol", "window_start")
    overwrite_partitions(sorted_windows, path, ["dt_hour"])


def read_hourly_table(spark: SparkSession, path: str, *extra_columns: str) -> DataFrame:
    """An hourly table. ``further_columns`` are given with their types, such as ``"origin string"``."""
    schema = ", ".join([WINDOWS, "dt_hour string", *extra_columns])
    extra_names = [column.split()[0] for column in extra_columns]
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*WINDOW_COLUMNS, "dt_hour", *extra_names)
    )


def upsert_hourly_table(windows: DataFrame, path: str) -> None:
    """Upsert windows into an hourly table on symbol and window start, reading only the affected partitions.

    Upserted rows get an ``origin`` of ``inserted`` or ``replaced``; other rows keep their existing value.
    """
    spark = windows.sparkSession
    updates = windows.select(*WINDOW_COLUMNS, lit("inserted").alias("origin"))
    if not Folder(spark, path).has_data():
        write_hourly_table(updates, path)
        return
    with cached(updates):
        # Safe to collect: one label per hour, regardless of the row count.
        hours = updates.agg(collect_set(hour_label("window_start"))).first()[0]
        existing = read_hourly_table(spark, path, "origin string").filter(
            col("dt_hour").isin(hours)
        )
        join_keys = ["symbol", "window_start"]
        values = struct(*[name for name in updates.columns if name not in join_keys])
        joined = existing.select(*join_keys, values.alias("old")).join(
            updates.select(*join_keys, values.alias("new")), join_keys, "full"
        )
        replacement = when(
            col("old").isNotNull(), col("new").withField("origin", lit("replaced"))
        )
        write_hourly_table(
            joined.withColumn("row", coalesce(replacement, "new", "old")).select(
                *join_keys, "row.*"
            ),
            path,
        )


def write_parquet_archive(windows: DataFrame, path: str) -> None:
    """Write windows partitioned by hour and symbol, overwriting the affected partitions."""
    with_partition_columns = windows.withColumns(
        {
            "dt_hour": hour_label("window_start"),
            "odd_symbol": when(
                ~col("symbol").rlike(_PATH_SAFE_SYMBOL_PATTERN), col("symbol")
            ),
            "symbol": _symbol_partition_value(col("symbol")),
        }
    )
    # A partition has at most 3,600 rows, so opening files dominates the write cost.
    partition_columns = ["dt_hour", "symbol"]
    sorted_windows = spread(
        with_partition_columns, *partition_columns
    ).sortWithinPartitions(*partition_columns, "window_start")
    overwrite_partitions(sorted_windows, path, partition_columns)


def read_parquet_archive(
    spark: SparkSession, path: str, symbol: str | None = None
) -> DataFrame:
    """Read the output of ``write_parquet_archive``, optionally pruning partitions to one ``symbol``."""
    archive = spark.read.schema(
        f"{WINDOWS}, odd_symbol string, dt_hour string"
    ).parquet(path)
    if symbol is not None:
        archive = archive.filter(col("symbol") == _symbol_partition_value(lit(symbol)))
    return archive.withColumn("symbol", coalesce("odd_symbol", "symbol")).select(
        *WINDOW_COLUMNS, "dt_hour"
    )


def _symbol_partition_value(symbol: Column) -> Column:
    """Return the symbol, or its hash if it is too long or unsafe to use as a folder name."""
    return when(symbol.rlike(_PATH_SAFE_SYMBOL_PATTERN), symbol).otherwise(
        concat(lit("-"), sha2(symbol, 256))
    )
