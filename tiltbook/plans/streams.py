"""Streaming queries that consume book events and return their output tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tiltbook.execution import new_work_dir
from tiltbook.sources.tables import read_or_empty, stream_table
from tiltbook.streaming import signals, windows
from tiltbook.streaming.runner import Runner


def stream_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each symbol's one-second imbalance once, when its window closes."""
    return _run_stream_to_table(
        windows.second_imbalance(_stream_book_events(spark, data_dir)), "windows"
    )


def stream_imbalance_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the one-second imbalance into one-minute OHLC bars."""
    return _run_stream_to_table(
        windows.minute_bars(_stream_book_events(spark, data_dir)), "bars"
    )


def stream_sliding_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean imbalance over ten-second windows that slide every two seconds."""
    return _run_stream_to_table(
        windows.sliding_imbalance(_stream_book_events(spark, data_dir)), "sliding"
    )


def stream_silent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit per-symbol session windows that close after more than five seconds of inactivity."""
    return _run_stream_to_table(
        windows.activity_spells(_stream_book_events(spark, data_dir)), "spells"
    )


def stream_distinct_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid books, dropping redelivered and repeated events."""
    return _run_job_to_table(
        signals.pass_distinct_books,
        _stream_book_events(spark, data_dir),
        "books",
        signals.DISTINCT_BOOKS_SCHEMA,
    )


def stream_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a record whenever a symbol's served imbalance changes."""
    return _run_job_to_table(
        signals.push_changes,
        _stream_book_events(spark, data_dir),
        "changes",
        signals.CHANGES_SCHEMA,
    )


def stream_pressure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per run of at least three consecutive seconds of strong imbalance on the same side."""
    return _run_job_to_table(
        signals.raise_pressure_alerts,
        _stream_book_events(spark, data_dir),
        "alerts",
        signals.ALERTS_SCHEMA,
    )


def _stream_book_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "book_events")


def _run_stream_to_table(stream: DataFrame, table: str) -> DataFrame:
    output_dir = new_work_dir(stream.sparkSession, table)
    Runner(f"{output_dir}/checkpoint").to_table(stream, table, f"{output_dir}/{table}")
    return read_or_empty(stream.sparkSession, f"{output_dir}/{table}", stream.schema)


def _run_job_to_table(
    job: Callable[[DataFrame, str, Runner], object],
    events: DataFrame,
    table: str,
    schema: str,
) -> DataFrame:
    output_dir = new_work_dir(events.sparkSession, table)
    job(events, output_dir, Runner(f"{output_dir}/checkpoint"))
    return read_or_empty(events.sparkSession, f"{output_dir}/{table}", schema)
