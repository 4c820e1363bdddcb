"""Queries that maintain the latest-value store and serve client requests."""

from pyspark.sql import DataFrame, SparkSession

from tiltbook.execution import new_work_dir
from tiltbook.functions.clock import MINUTE_MS
from tiltbook.operators import serving
from tiltbook.operators.imbalance import latest_window_per_symbol
from tiltbook.plans import inputs
from tiltbook.sources.latest import (
    LatestTable,
    compare_with_history,
    to_key_values,
    with_age,
)
from tiltbook.sources.tables import read_table


def serve_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a response to each lookup request using the latest-value store."""
    return serving.build_lookup_responses(
        read_table(spark, data_dir, "lookup_requests"), inputs.latest(spark, data_dir)
    )


def lookups_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lookup request to history as of its request time."""
    return serving.audit_lookups(
        read_table(spark, data_dir, "lookup_requests"),
        inputs.load_history(spark, data_dir),
    )


def serve_feed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the frames sent to feed subscribers at one-second intervals."""
    subscriptions = read_table(spark, data_dir, "feed_subscriptions")
    return serving.build_feed_frames(
        subscriptions, inputs.load_history(spark, data_dir)
    )


def dashboard_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard gauge value, color flag and last update time for each stored symbol."""
    return serving.build_gauges(inputs.latest(spark, data_dir))


def latest_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the latest window per symbol into keys and fields for a key-value store."""
    return to_key_values(latest_window_per_symbol(inputs.windows(spark, data_dir)))


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest book event windows into the latest-value table and return its contents."""
    table = _seed_latest_table(spark, data_dir)
    table.upsert(inputs.windows(spark, data_dir))
    return table.read()


def expire_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a one-minute TTL to the latest-value table and return the remaining rows with their age."""
    table = _seed_latest_table(spark, data_dir)
    table.expire(MINUTE_MS)
    return with_age(table.read()).drop("outcome")


def latest_versus_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each symbol's stored latest value against its latest archived window."""
    return compare_with_history(
        inputs.latest(spark, data_dir), inputs.load_history(spark, data_dir)
    )


def _seed_latest_table(spark: SparkSession, data_dir: str) -> LatestTable:
    table = LatestTable(spark, new_work_dir(spark, "latest"))
    table.load(inputs.latest(spark, data_dir))
    return table
