"""Statistics and patterns in the archived imbalance history."""

from pyspark.sql import DataFrame, SparkSession

from tiltbook.analytics import comovement, patterns, statistics
from tiltbook.plans import inputs


def history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's hourly, daily and overall imbalance statistics."""
    return statistics.period_statistics(inputs.load_history(spark, data_dir))


def approx_imbalance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 1st, 50th and 99th percentiles of each symbol's imbalance, per day and overall."""
    return statistics.imbalance_quantiles(inputs.load_history(spark, data_dir))


def most_lopsided_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five symbols with the most imbalanced books in each hour."""
    return statistics.most_imbalanced_symbols(inputs.load_history(spark, data_dir))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's history, distinguishing job outages from symbol inactivity."""
    return statistics.missing_seconds(inputs.load_history(spark, data_dir))


def rolling_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each second's imbalance against the preceding minute."""
    return patterns.rolling_scores(inputs.load_history(spark, data_dir))


def smoothed_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth the imbalance with a ten-second half-life."""
    return patterns.smoothed_imbalance(inputs.load_history(spark, data_dir))


def pressure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive seconds into runs by whether they are bid-heavy."""
    return patterns.pressure_runs(inputs.load_history(spark, data_dir))


def imbalance_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's imbalance autocorrelation at lags between 1 and 60 seconds."""
    return patterns.autocorrelation(inputs.load_history(spark, data_dir))


def similar_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three closest historical matches to each symbol's latest ten seconds, and what followed them."""
    return patterns.similar_patterns(inputs.load_history(spark, data_dir))


def symbol_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise symbol correlations at zero lag and with either symbol leading by one second."""
    return comovement.pair_correlations(inputs.load_history(spark, data_dir))


def correlated_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of symbols linked by correlations of at least 0.5."""
    return comovement.correlated_groups(inputs.load_history(spark, data_dir))
