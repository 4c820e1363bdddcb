"""Test that approximate reports stay within their error bounds on inputs too large for exact sketches."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import (
    array,
    col,
    exp,
    floor,
    lit,
    rand,
    randn,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from tests.builders import MIDNIGHT_MS, at, diff, table
from tests.compare import collect_rows
from tiltbook.analytics import feed_load, statistics


@pytest.fixture(scope="module")
def diffs(spark):
    """Generate diffs spanning two days with heavy-tailed prices and latencies, plus two malformed diffs."""
    event_time = MIDNIGHT_MS - 3_000_000 + col("id") * 100

    def random_levels(seed):
        price = floor(exp(rand(seed) * 12)).cast("string")
        return array(struct(price.alias("price"), lit("1").alias("quantity")))

    generated_df = spark.range(60_000, numPartitions=7).select(
        col("id").alias("arrival_seq"),
        timestamp_millis(event_time + floor(exp(randn(1) + 6)) - 100).alias(
            "received_at"
        ),
        when(col("id") % 10 == 0, "rare").otherwise("hot").alias("symbol"),
        lit(1).alias("session_id"),
        event_time.alias("event_time"),
        col("id").alias("first_update_id"),
        col("id").alias("final_update_id"),
        random_levels(2).alias("bids"),
        random_levels(3).alias("asks"),
    )
    malformed_rows = [
        diff(-1, 1, 1, bids="bad:1", symbol="hot"),
        (-2, at(0), "hot", 1, None, 1, 1, [], []),
    ]
    return generated_df.unionByName(table(spark, "depth_diffs", malformed_rows))


@pytest.fixture(scope="module")
def touched(diffs):
    counts = defaultdict(Counter)
    valid_df = diffs.filter("arrival_seq >= 0").select(
        "symbol", "event_time", "bids", "asks"
    )
    for symbol, event_time, bids, asks in collect_rows(valid_df):
        for period in (f"{at(event_time):%Y-%m-%d}", "all"):
            counts[symbol, period].update([("bid", bids[0][0]), ("ask", asks[0][0])])
    return counts


def assert_quantiles(values, estimates, probabilities, rank_error):
    values = sorted(values)
    assert estimates == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = rank_error * len(values) + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= probability * len(values) <= max_rank + tolerance


def test_latency_percentiles(diffs):
    latencies = defaultdict(list)
    times_df = diffs.filter("event_time is not null").select(
        unix_millis("received_at").alias("received"), "event_time"
    )
    for received_ms, event_time in collect_rows(times_df):
        latencies[f"{at(received_ms):%Y-%m-%d--%H}"].append(received_ms - event_time)
    report = collect_rows(feed_load.feed_latency(diffs))
    assert sorted(row[0] for row in report) == sorted(latencies)
    for hour, count, late_count, max_ms, *estimates in report:
        assert (count, late_count, max_ms) == (
            len(latencies[hour]),
            sum(ms > 2000 for ms in latencies[hour]),
            max(latencies[hour]),
        )
        assert_quantiles(latencies[hour], estimates, (0.5, 0.95, 0.99), 0.002)


def test_imbalance_quantiles(spark):
    history = spark.range(90_000, numPartitions=7).select(
        lit("X").alias("symbol"),
        (MIDNIGHT_MS + col("id") * 1000).alias("window_start"),
        randn(1).alias("imbalance"),
    )
    values_by_period = defaultdict(list)
    for _, window_start, value in collect_rows(history):
        values_by_period["all"].append(value)
        values_by_period[f"{at(window_start):%Y-%m-%d}"].append(value)
    report = collect_rows(statistics.imbalance_quantiles(history))
    assert {row[1]: row[2] for row in report} == {
        period: len(values) for period, values in values_by_period.items()
    }
    for _, period, _, *estimates in report:
        assert_quantiles(values_by_period[period], estimates, (0.01, 0.5, 0.99), 0.005)


def test_distinct_levels(diffs, touched):
    report = collect_rows(feed_load.distinct_levels(diffs))
    assert {row[:2]: row[2] for row in report} == {
        key: counts.total() for key, counts in touched.items()
    }
    for symbol, period, _, estimate in report:
        assert estimate == pytest.approx(len(touched[symbol, period]), rel=0.05)


def test_busiest_levels(diffs, touched):
    report = collect_rows(feed_load.busiest_levels(diffs))
    for symbol in ("hot", "rare"):
        counts = touched[symbol, "all"]
        total = counts.total()
        estimates = {
            row[1:3]: row[4] for row in report if row[0] == symbol and row[3] == total
        }
        assert (
            set()
            < {level for level, count in counts.items() if count >= 0.01 * total}
            <= set(estimates)
        )
        for level, estimate in estimates.items():
            assert abs(estimate - counts[level]) <= 0.005 * total <= counts[level]
