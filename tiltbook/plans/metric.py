"""Queries for the imbalance metric and data quality checks on its source book events."""

from pyspark.sql import DataFrame, SparkSession

from tiltbook.analytics import quality
from tiltbook.functions.formats import format_log_line
from tiltbook.operators import events, imbalance
from tiltbook.plans import inputs


def windowed_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute depth-weighted imbalance per symbol and second from the book with the highest update ID."""
    return inputs.windows(spark, data_dir)


def type_book_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid book events with prices and quantities cast to numeric types."""
    return events.to_typed_books(inputs.events(spark, data_dir))


def best_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-of-book bid and ask prices for each valid book."""
    return events.best_quotes(inputs.events(spark, data_dir))


def event_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted bid depth, weighted ask depth and imbalance for each valid book."""
    return imbalance.event_imbalance(inputs.events(spark, data_dir))


def latest_book_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book with the highest update ID per symbol and one-second window."""
    return imbalance.latest_book_per_window(inputs.events(spark, data_dir))


def latest_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest window per symbol, rounded to serving precision."""
    return imbalance.latest_per_symbol(inputs.windows(spark, data_dir))


def console_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each window as a job log line."""
    return inputs.windows(spark, data_dir).select(
        "symbol", "window_start", format_log_line().alias("line_text")
    )


def imbalance_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute imbalance for 1-, 5- and 60-second windows, each at depths of 1, 5, 10 and 20 levels."""
    return imbalance.parameter_sweep(
        inputs.events(spark, data_dir), (1_000, 5_000, 60_000), (1, 5, 10, 20)
    )


def book_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per symbol, the data quality issues that the imbalance metric does not check for."""
    return quality.quality_report(inputs.events(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that arrived after a streaming job would have closed their window."""
    return quality.late_events(inputs.events(spark, data_dir))


def live_versus_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare streaming and backfill results for each window."""
    return quality.live_versus_backfill(inputs.events(spark, data_dir))


def disorder_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped events and lost or changed windows for watermark delays from 0 to 60 seconds."""
    return quality.tolerance_sweep(
        inputs.events(spark, data_dir), (0, 500, 1_000, 2_000, 5_000, 10_000, 60_000)
    )
