"""Input loaders and settings shared across queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tiltbook.operators.imbalance import windowed_imbalance
from tiltbook.operators.sequencing import SessionLog, build_session_log
from tiltbook.sources.archive import to_history
from tiltbook.sources.latest import parse_stored_hashes
from tiltbook.sources.tables import read_table

# Cutoff timestamp for point-in-time book queries, stopping a stream, and the training/scoring split.
CUTOFF = datetime(2026, 6, 10, tzinfo=UTC)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded order book events."""
    return read_table(spark, data_dir, "book_events")


def windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-second imbalance windows from the recorded book events."""
    return windowed_imbalance(events(spark, data_dir))


def depth(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the recorded depth snapshots and diffs."""
    return read_table(spark, data_dir, "depth_snapshots"), read_table(
        spark, data_dir, "depth_diffs"
    )


def sessions(
    spark: SparkSession, data_dir: str, with_levels: bool = True
) -> SessionLog:
    """Build the session log by classifying the recorded diffs against their snapshots."""
    return build_session_log(*depth(spark, data_dir), with_levels=with_levels)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history from the archive, keeping the last valid line per symbol and window."""
    return to_history(read_table(spark, data_dir, "archive_lines"))


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the recorded entries of the latest-value store."""
    return parse_stored_hashes(read_table(spark, data_dir, "latest_hashes"))
