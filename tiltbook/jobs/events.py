"""Batch jobs that process decoded order book events."""

from pyspark.sql import DataFrame

from tiltbook.execution import cached
from tiltbook.operators.imbalance import windowed_imbalance
from tiltbook.sources.archive import write_csv_archive
from tiltbook.sources.history import write_parquet_archive
from tiltbook.sources.latest import LatestTable


def archive_events(events: DataFrame, output: str) -> None:
    """Archive every window to both ``csv`` (partitioned by hour) and ``parquet`` (by hour and symbol).

    Affected partitions are overwritten, so ``events`` must cover complete hours.
    """
    with cached(windowed_imbalance(events)) as windows:
        write_csv_archive(windows, f"{output}/csv")
        write_parquet_archive(windows, f"{output}/parquet")


def refresh_latest(events: DataFrame, path: str, ttl_ms: int | None = None) -> None:
    """Upsert each symbol's latest window into a latest-value table, then expire entries older than ``ttl_ms``."""
    latest_table = LatestTable(events.sparkSession, path)
    latest_table.upsert(windowed_imbalance(events))
    if ttl_ms is not None:
        latest_table.expire(ttl_ms)
