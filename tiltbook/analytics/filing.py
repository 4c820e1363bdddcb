"""Data quality audit of the CSV archive's hourly partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    substring_index,
)

from tiltbook.functions.clock import hour_label
from tiltbook.sources.archive import parse_lines


def audit_archive_partitions(lines: DataFrame) -> DataFrame:
    """Count the files and lines in each partition, including malformed, misfiled and superseded lines.

    A valid line is *misfiled* if its window falls outside the partition's hour, so a range scan
    can miss it, and *superseded* if its window was written again later. Both require compaction.
    """
    is_valid = col("is_sound")
    parsed_df = parse_lines(lines).withColumn(
        "folder", substring_index("file_path", "/", 1)
    )
    stats = parsed_df.groupBy("folder").agg(
        count_distinct("file_path").alias("files"),
        count("*").alias("lines"),
        count_if(~is_valid).alias("damaged"),
        count_if(
            is_valid & ~hour_label("window_start").eqNullSafe(col("folder"))
        ).alias("misfiled"),
    )
    lines_by_window = parsed_df.filter(is_valid).groupBy("symbol", "window_start")
    latest_counts = (
        lines_by_window.agg(max_by("folder", "line_id").alias("folder"))
        .groupBy("folder")
        .count()
    )
    superseded_count = col("lines") - col("damaged") - coalesce("count", lit(0))
    return stats.join(latest_counts, "folder", "left").select(
        *stats.columns, superseded_count.alias("superseded")
    )
