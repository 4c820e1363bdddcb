"""Queries that write, read and clean the archive of window results."""

from pyspark.sql import DataFrame, SparkSession

from tiltbook.analytics.filing import audit_archive_partitions
from tiltbook.execution import new_work_dir
from tiltbook.jobs.compaction import compact_archive
from tiltbook.plans import inputs
from tiltbook.schemas import WINDOW_COLUMNS
from tiltbook.sources import archive, history
from tiltbook.sources.tables import read_table, stream_table
from tiltbook.streaming.runner import Runner
from tiltbook.streaming.topic import run_imbalance_job


def write_csv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the book event windows to an hourly CSV archive and return all of its lines."""
    path = new_work_dir(spark, "csv-archive")
    archive.write_csv_archive(inputs.windows(spark, data_dir), path)
    return archive.read_csv_lines(spark, path)


def write_parquet_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the book event windows as Parquet by hour and symbol, and read them back."""
    path = new_work_dir(spark, "parquet-archive")
    history.write_parquet_archive(inputs.windows(spark, data_dir), path)
    return history.read_parquet_archive(spark, path)


def history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the recorded archive to non-Hive-style hourly partitions and register the SQL view ``imbalance``."""
    return archive.register_history_table(spark, _restore_archive(spark, data_dir))


def read_history_range(
    spark: SparkSession,
    data_dir: str,
    first: str = "2026-06-03--00",
    last: str = "2026-06-09--23",
) -> DataFrame:
    """Read the valid records from a range of the recorded archive's hourly partitions."""
    lines_df = archive.read_hour_folders(
        spark, _restore_archive(spark, data_dir), first, last
    )
    return archive.parse_valid_lines(lines_df).select(*WINDOW_COLUMNS, "dt_hour")


def live_archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the recorded archive with the imbalance job, then summarize it by symbol and hour."""
    work_dir = new_work_dir(spark, "cold-path")
    archive.restore_hour_folders(
        read_table(spark, data_dir, "archive_lines"), f"{work_dir}/archive"
    )
    run_imbalance_job(
        stream_table(spark, data_dir, "book_messages"),
        work_dir,
        Runner(f"{work_dir}/checkpoint"),
    )
    archive.register_history_table(spark, f"{work_dir}/archive")
    return spark.sql("""
        SELECT symbol, dt_hour, count(*) AS lines, count(DISTINCT window_start) AS windows,
               min(window_start) AS first_window, max(window_start) AS last_window,
               avg(imbalance) AS mean_imbalance, min(imbalance) AS min_imbalance, max(imbalance) AS max_imbalance
        FROM sound_imbalance
        GROUP BY symbol, dt_hour
        """)


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the recorded archive into a deduplicated, typed table with a count of each window's copies."""
    work_dir = new_work_dir(spark, "compacted")
    compact_archive(read_table(spark, data_dir, "archive_lines"), work_dir)
    return history.read_hourly_table(
        spark, f"{work_dir}/history", "copies bigint", "conflicting boolean"
    )


def archive_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each archive partition that are malformed, in the wrong hour or superseded."""
    return audit_archive_partitions(read_table(spark, data_dir, "archive_lines"))


def _restore_archive(spark: SparkSession, data_dir: str) -> str:
    path = new_work_dir(spark, "hour-folders")
    archive.restore_hour_folders(read_table(spark, data_dir, "archive_lines"), path)
    return path
