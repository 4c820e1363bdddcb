"""Tests for history analytics on a synthetic archive whose time series cross hour and day boundaries."""

import random

import pytest

from tests.builders import MIDNIGHT_MS, at, table, window, windows
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_duckdb_rows,
)
from tiltbook.analytics import comovement, patterns
from tiltbook.operators.components import connected_components
from tiltbook.plans import history, history_sql, inputs, serving, serving_sql
from tiltbook.sources.tables import table_path

HOUR_MS = 3_600_000


@pytest.fixture(scope="module")
def archive_dir(spark, tmp_path_factory):
    rng, rows = random.Random(4), []
    for boundary in (MIDNIGHT_MS, MIDNIGHT_MS + HOUR_MS, MIDNIGHT_MS + 30 * HOUR_MS):
        signal = 0.0
        for start in range(boundary - 90_000, boundary + 80_000, 1000):
            lagged_signal = signal
            signal = 0.8 * signal + rng.gauss(0, 0.25)
            series = {
                "LEAD": signal,
                "TRAIL": lagged_signal + rng.gauss(0, 0.05),
                "É": signal + rng.gauss(0, 0.1),
                "NOISE": rng.uniform(-1, 1),
                "FLAT": 0.1,
                "STEPS": boundary / MIDNIGHT_MS * 1000 - 1000,
                "FLAT_WHEN_SHARED": 0.3 if start % 2000 else rng.random(),
                **({"ODD_SECONDS": rng.random()} if start % 2000 else {}),
            }
            if rng.random() < 0.97:
                rows += [
                    (symbol, start, value)
                    for symbol, value in series.items()
                    if rng.random() < 0.96
                ]
    rows += [
        ("LEAD", MIDNIGHT_MS + 379_000, 0.9),
        ("LEAD", MIDNIGHT_MS + 680_000, -0.9),
        ("ONCE", MIDNIGHT_MS, 0),
    ]
    rows += [
        (symbol, start, -value)
        for symbol, start, value in rng.sample(rows, 20)
        if symbol == "NOISE"
    ]
    lines = [
        f"{symbol},{start},{start + 1000},{value:.6f},2.0,1.5"
        for symbol, start, value in rows
    ]

    request_times = [
        MIDNIGHT_MS + offset
        for offset in (
            -HOUR_MS,
            -1,
            0,
            1,
            999,
            1000,
            HOUR_MS // 2,
            5 * HOUR_MS,
            99 * HOUR_MS,
        )
    ]
    raw_symbols = ["lead", "Once", "é", " lead", "unknown", None]
    requests = [
        (at(request_time), symbol)
        for request_time in request_times
        for symbol in raw_symbols
    ]
    intervals = [(-100_300, 7_000), (1_234, 2 * HOUR_MS), (500, 500), (9, 1), (0, None)]
    subscriptions = [
        (at(MIDNIGHT_MS + a), b and at(MIDNIGHT_MS + b), symbol)
        for a, b in intervals
        for symbol in raw_symbols
    ]
    tables = {
        "archive_lines": [("2026-06-02--00/imbalance-a-0.csv", line) for line in lines],
        "lookup_requests": requests,
        "feed_subscriptions": subscriptions,
    }
    base_dir = str(tmp_path_factory.mktemp("archive"))
    for name, values in tables.items():
        table(
            spark, name, [(index, *row) for index, row in enumerate(values)]
        ).write.parquet(table_path(base_dir, name))
    return base_dir


@pytest.mark.parametrize(
    "name",
    [
        "history_stats",
        "most_lopsided_symbols",
        "history_gaps",
        "rolling_imbalance",
        "smoothed_imbalance",
        "pressure_runs",
        "imbalance_autocorrelation",
        "similar_patterns",
        "symbol_correlations",
        "correlated_symbol_groups",
    ],
)
def test_analytics_match_sql_across_hour_boundaries(spark, archive_dir, name):
    result_df = getattr(history, name)(spark, archive_dir)
    assert assert_matches_sql(
        result_df, archive_dir, getattr(history_sql, name.upper())
    )


@pytest.mark.parametrize("name", ["lookups_as_of", "serve_feed_frames"])
def test_as_of_queries_look_back_across_empty_hours(spark, archive_dir, name):
    result_df = getattr(serving, name)(spark, archive_dir)
    assert assert_matches_sql(
        result_df, archive_dir, getattr(serving_sql, name.upper())
    )


def test_correlations_are_independent_of_block_size(spark, archive_dir):
    expected = fetch_duckdb_rows(archive_dir, history_sql.SYMBOL_CORRELATIONS)
    correlations = {row[:3]: row[4] for row in expected}
    assert correlations["LEAD", "TRAIL", 1] > 0.95 > correlations["LEAD", "TRAIL", -1]
    assert correlations["FLAT_WHEN_SHARED", "ODD_SECONDS", 0] is None
    assert_same_rows(
        comovement.pair_correlations(
            inputs.load_history(spark, archive_dir), block_symbols=2
        ),
        expected,
    )


def test_pressure_run_can_span_multiple_hours(spark):
    rows = [
        window("X", MIDNIGHT_MS + second * 1000, 0.25 + (second == 4000) / 2)
        for second in range(-5, 7205)
    ]
    runs_df = patterns.pressure_runs(windows(spark, rows))
    assert collect_rows(runs_df) == [
        ("X", MIDNIGHT_MS - 5000, MIDNIGHT_MS + 7_205_000, True, 7210, 0.75)
    ]


@pytest.mark.parametrize("half_life", [10_000, 2 * HOUR_MS])
def test_exponential_smoothing_propagates_extreme_value_across_hours(spark, half_life):
    rows = [
        window("X", MIDNIGHT_MS + step * 300_000, 0.5 if step else 1e300)
        for step in range(60)
    ]
    decay = 0.5 ** (300_000 / half_life)
    smoothed = 1e300
    expected = []
    for symbol, start, _, value, *_ in rows:
        smoothed = decay * smoothed + (1 - decay) * value
        expected.append((symbol, start, value, smoothed))
    assert_same_rows(
        patterns.smoothed_imbalance(windows(spark, rows), half_life), expected
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(999, leaf) for leaf in range(500, 600)],
        (7000, 7000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "one int, other int"), "one", "other"
    )
    assert_same_rows(
        components_df,
        [(node, 0) for node in chain]
        + [(node, 500) for node in [999, *range(500, 600)]],
    )
