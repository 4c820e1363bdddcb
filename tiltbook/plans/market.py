"""Queries for prices and trading costs in the published order books, and for upstream feed load."""

from pyspark.sql import DataFrame, SparkSession

from tiltbook.analytics import backtest, feed_load, market
from tiltbook.plans import inputs
from tiltbook.sources.tables import read_table


def quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mid price, spread and imbalance into one-minute bars."""
    return market.quote_bars(inputs.events(spark, data_dir))


def sweep_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate execution costs for three market order sizes against the visible levels."""
    return market.sweep_costs(inputs.events(spark, data_dir))


def forward_returns_by_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 1-, 5- and 10-second forward mid-price returns by imbalance bin."""
    return market.returns_by_imbalance(inputs.events(spark, data_dir))


def backtest_imbalance_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest following imbalances of magnitude >= 0.5, reporting daily trades, equity and drawdown per symbol."""
    return backtest.backtest(inputs.events(spark, data_dir))


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate feed latency percentiles per hour."""
    return feed_load.feed_latency(read_table(spark, data_dir, "depth_diffs"))


def approx_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct price levels updated per symbol, daily and overall."""
    return feed_load.distinct_levels(read_table(spark, data_dir, "depth_diffs"))


def approx_busiest_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the price levels that account for at least 1% of their symbol's updates."""
    return feed_load.busiest_levels(read_table(spark, data_dir, "depth_diffs"))
