"""The CSV archive of window results: headerless, unquoted lines partitioned by hour.

This library writes ``dt_hour=<hour>`` folders, based on the window start. Legacy archives use plain
``<hour>`` folders, based on write time, and contain duplicate and malformed lines.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_size,
    col,
    count,
    get,
    left,
    length,
    lit,
    max_by,
    nullif,
    regexp_extract,
    split,
    substring_index,
    try_subtract,
)

from tiltbook.functions.clock import SECOND_MS, hour_label, is_hour_label
from tiltbook.functions.formats import format_archive_line
from tiltbook.functions.numbers import is_finite, parse_integer, parse_number
from tiltbook.functions.once import with_columns_once
from tiltbook.schemas import WINDOW_BOUND_COLUMNS, MEASURE_COLUMNS, WINDOW_COLUMNS
from tiltbook.sources.files import Folder
from tiltbook.sources.sinks import overwrite_partitions
from tiltbook.sources.tables import create_empty_df, read_or_empty

# The earliest hour included in the history table.
FIRST_HOUR = "2026-06-01--00"
# Lines are about 70 bytes. Budgeting 128 bytes per line keeps each file within 128 MiB.
_LINES_PER_FILE = 1024 * 1024
_MAX_CONCURRENT_RENAMES = 16


def write_csv_archive(
    windows: DataFrame, path: str, batch_id: int | None = None
) -> None:
    """Write windows to hourly partitions.

    Batch jobs overwrite the affected hours. Streaming jobs pass ``batch_id`` to add a sub-partition to them.
    """
    by_hour = windows.withColumn("dt_hour", hour_label("window_start")).hint(
        "rebalance", "dt_hour"
    )
    lines = by_hour.select(format_archive_line().alias("value"), "dt_hour")
    partition_columns = ["dt_hour"]
    if batch_id is not None:
        lines = lines.withColumn("batch_id", lit(batch_id))
        partition_columns = [*partition_columns, "batch_id"]
    overwrite_partitions(
        lines, path, partition_columns, "text", maxRecordsPerFile=_LINES_PER_FILE
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines written by ``write_csv_archive``. Filtering on ``dt_hour`` prunes partitions."""
    return read_or_empty(
        spark, path, "value string, dt_hour string", "text"
    ).withColumnRenamed("value", "line_text")


def read_csv_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read windows written by ``write_csv_archive``, splitting from the right since symbols may contain commas."""
    line = col("line_text")
    numeric_text = substring_index(line, ",", 1 - len(WINDOW_COLUMNS))
    symbol = left(line, length(line) - length(numeric_text) - 1)
    split_lines = read_csv_lines(spark, path).withColumn(
        "fields", array_prepend(split(numeric_text, ","), symbol)
    )
    return split_lines.withColumns(_parse_fields(col("fields"))).select(
        *WINDOW_COLUMNS, "dt_hour"
    )


def restore_hour_folders(lines: DataFrame, path: str) -> None:
    """Restore text files in plain ``<hour>`` folders from a table of ``file_path`` and ``line_text``.

    ``path`` must not exist yet. Rows containing line breaks are dropped. Folder names that are not hour
    labels stay in Spark's escaped form to prevent path injection.
    """
    single_lines = lines.filter(~_has_line_break())
    with_folder = single_lines.select(
        "line_text", substring_index("file_path", "/", 1).alias("folder")
    )
    writer = with_folder.hint("rebalance", "folder").write.option(
        "maxRecordsPerFile", _LINES_PER_FILE
    )
    writer.partitionBy("folder").text(path)
    root = Folder(lines.sparkSession, path)
    hour_by_folder = {
        name: hour
        for name in root.names()
        if is_hour_label(hour := name.removeprefix("folder="))
    }
    # Object stores implement renames as copies, which they can run in parallel.
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(root.rename, hour_by_folder, hour_by_folder.values()))


def read_hour_folders(
    spark: SparkSession,
    path: str,
    first_hour: str = FIRST_HOUR,
    last_hour: str | None = None,
) -> DataFrame:
    """Read lines from ``first_hour`` to ``last_hour`` inclusive, in either folder layout.

    Other folders are not listed. ``dt_hour`` is derived from the file path, so filtering on it prunes files.
    """
    hour_by_folder = {
        name: name.removeprefix("dt_hour=") for name in Folder(spark, path).names()
    }
    folders = [
        name
        for name, hour in hour_by_folder.items()
        if is_hour_label(hour) and first_hour <= hour <= (last_hour or hour)
    ]
    if not folders:
        return create_empty_df(spark, "line_text string, dt_hour string")
    lines = spark.read.text(
        [f"{path}/{name}" for name in folders], recursiveFileLookup=True
    )
    hour = regexp_extract("_metadata.file_path", r".*[/=](\d+-\d\d-\d\d--\d\d)/", 1)
    return lines.select(col("value").alias("line_text"), hour.alias("dt_hour"))


def register_history_table(
    spark: SparkSession, path: str, view_name: str = "imbalance"
) -> DataFrame:
    """Register an archive's non-blank lines as the temp view ``view_name``, with nulls for unparseable fields.

    The view ``sound_<view_name>`` contains only valid lines. Both cover the files present at registration.
    """
    parsed = parse_lines(
        read_hour_folders(spark, path).filter(col("line_text").rlike(r"\S"))
    )
    parsed.filter("is_sound").select(
        *WINDOW_COLUMNS, "dt_hour"
    ).createOrReplaceTempView(f"sound_{view_name}")
    table = parsed.select(*WINDOW_COLUMNS, "dt_hour").withColumn(
        "symbol", nullif("symbol", lit(""))
    )
    table.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into six typed columns and add the validity flag ``is_sound``.

    A valid line has exactly six fields: a symbol, aligned one-second window bounds and three finite numbers.
    """
    split_lines = with_columns_once(lines, {"_fields": split("line_text", ",")})
    parsed = with_columns_once(split_lines, _parse_fields(col("_fields")))
    is_valid = (
        (array_size("_fields") == len(WINDOW_COLUMNS))
        & (col("symbol") != "")
        & (col("window_start") % SECOND_MS == 0)
        & (try_subtract("window_end", "window_start") == SECOND_MS)
        & is_finite("imbalance")
        & is_finite("weighted_bids")
        & is_finite("weighted_asks")
        & ~_has_line_break()
    )
    return parsed.withColumn("is_sound", is_valid.eqNullSafe(True)).drop("_fields")


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse archive lines and drop the invalid ones."""
    return parse_lines(lines).filter("is_sound").drop("is_sound")


def deduplicate_windows(valid_lines: DataFrame) -> DataFrame:
    """Keep the row with the highest ``line_id`` per symbol and window, adding the row count (``copies``)
    and whether the duplicates disagree (``conflicting``)."""
    conflict_checks = [F.min(name) != F.max(name) for name in MEASURE_COLUMNS]
    windows = valid_lines.groupBy("symbol", "window_start").agg(
        *[max_by(name, "line_id").alias(name) for name in MEASURE_COLUMNS],
        count("*").alias("copies"),
        reduce(or_, conflict_checks).alias("conflicting"),
    )
    with_window_end = windows.withColumn("window_end", col("window_start") + SECOND_MS)
    return with_window_end.select(*WINDOW_COLUMNS, "copies", "conflicting")


def to_history(lines: DataFrame) -> DataFrame:
    """Build the history from archive lines: at most one row per symbol and second, with only finite values."""
    return deduplicate_windows(parse_valid_lines(lines)).select(*WINDOW_COLUMNS)


def _parse_fields(fields: Column) -> dict[str, Column]:
    raw_fields = {
        name: get(fields, position) for position, name in enumerate(WINDOW_COLUMNS)
    }
    bounds = {name: parse_integer(raw_fields[name]) for name in WINDOW_BOUND_COLUMNS}
    return (
        raw_fields
        | bounds
        | {name: parse_number(raw_fields[name]) for name in MEASURE_COLUMNS}
    )


def _has_line_break() -> Column:
    return col("line_text").contains("\n") | col("line_text").contains("\r")
