"""Tests for the models against NumPy on recorded data and against known ground truth on synthetic data."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.builders import (
    MIDNIGHT_MS,
    at,
    diff,
    make_book_event,
    table,
    window,
    windows,
)
from tests.compare import assert_same_rows, collect_rows, fetch_duckdb_rows
from tiltbook.functions.clock import epoch_millis
from tiltbook.models import forecast, regimes, response, shapes
from tiltbook.plans import inputs
from tiltbook.plans.inputs_sql import EVENTS_CTES, HISTORY_CTES, RETURNS_CTES, query

CUTOFF_MS = epoch_millis(inputs.CUTOFF)


@pytest.fixture(scope="module")
def pairs(data_dir):
    select_sql = "SELECT symbol, window_start, imbalance, return_bps, b, a FROM paired WHERE horizon_seconds = 1"
    return fetch_duckdb_rows(data_dir, query(EVENTS_CTES, RETURNS_CTES, select_sql))


@pytest.fixture(scope="module")
def steps(data_dir):
    select_sql = """SELECT y.symbol, y.window_start, x.imbalance AS before, y.imbalance
        FROM history x JOIN history y ON y.symbol = x.symbol AND y.window_start = x.window_end"""
    return fetch_duckdb_rows(data_dir, query(HISTORY_CTES, select_sql))


def top_ten_quantities(side):
    return np.array([quantity for _, quantity in side[:10]] + [0.0] * (10 - len(side)))


def test_direction_probability_is_half_when_training_data_is_separable(spark):
    quotes = [(100, 9), (101, 1), (100, 9), (101, 1), (100, 9), (101, 5)]
    rows = [
        make_book_event(n, n * 1000, n, f"{price}:{size}", f"{price + 1}:5")
        for n, (price, size) in enumerate(quotes)
    ]
    assert collect_rows(
        response.predict_direction(table(spark, "book_events", rows), at(4000))
    ) == [("X", 4000, True, 0.5)]


def test_forecast_fits_second_lag_without_lookahead_bias(spark):
    rng, values = random.Random(7), [0.0, 0.0]
    for _ in range(4000):
        values.append(0.1 * values[-1] + 0.8 * values[-2] + rng.gauss(0, 0.1))
    values[-1] = 1e6
    rows = [
        window("X", MIDNIGHT_MS + second * 1000, value)
        for second, value in enumerate(values)
    ]
    predictions = sorted(
        collect_rows(
            forecast.forecast_imbalance(
                windows(spark, rows), at(MIDNIGHT_MS + 3_600_000)
            )
        )
    )
    expected = [
        0.1 * values[second - 1] + 0.8 * values[second - 2]
        for second in range(3600, len(values))
    ]
    assert [row[3] for row in predictions] == pytest.approx(expected, abs=0.02)


def test_forecast_fits_second_lag_on_short_series(spark):
    rows = [
        window("X", MIDNIGHT_MS + second * 1000, np.sin(second))
        for second in range(120)
    ]
    predictions = collect_rows(
        forecast.forecast_imbalance(windows(spark, rows), at(MIDNIGHT_MS + 100_000))
    )
    assert [row[3] for row in predictions] == pytest.approx(
        [row[2] for row in predictions], abs=0.02
    )


@pytest.mark.parametrize("distinct", [1, 2, 3])
def test_rare_shapes_form_separate_clusters(spark, distinct):
    sides = ["100:1"] * 300 + ["100:1 99:1", "100:1 99:1 98:5"][: distinct - 1]
    rows = [make_book_event(seq, 0, bids=bids) for seq, bids in enumerate(sides)]
    clustered = collect_rows(shapes.cluster_shapes(table(spark, "book_events", rows)))
    assert sorted(Counter(row[2] for row in clustered).values()) == [1] * (
        distinct - 1
    ) + [300]
    assert max(row[3] for row in clustered) < 1e-9


def test_recovers_known_regimes_regardless_of_depth_scale(spark):
    rng, rows, true_regimes = random.Random(8), [], {}
    for symbol, scale in [("BIG", 5000), ("SMALL", 0.2)]:
        for second in range(-600, 600):
            regime = second // 40 % 3
            start = MIDNIGHT_MS + second * 1000
            depth = scale * rng.lognormvariate(0.6 * (regime == 1), 0.4)
            if rng.random() < 0.85:
                rows.append(
                    window(
                        symbol, start, rng.gauss(0.4 * (regime - 1), 0.3), depth, depth
                    )
                )
                true_regimes[symbol, start] = regime
    edge_case_rows = [
        window("ONCE", MIDNIGHT_MS, 7, 0, 0),
        *[window("FLAT", n * 10**9, 0.1, -1, 1e300) for n in range(3)],
    ]
    labelled = collect_rows(
        regimes.label_regimes(windows(spark, rows + edge_case_rows))
    )
    assert sorted(row[:2] for row in labelled) == sorted(
        row[:2] for row in rows + edge_case_rows
    )
    assert all(1 / 3 <= row[4] <= 1 + 1e-9 for row in labelled)
    assert (
        np.mean(
            [
                row[3] == true_regimes[row[:2]]
                for row in labelled
                if row[:2] in true_regimes
            ]
        )
        > 0.93
    )


def test_regimes_are_independent_of_hour_boundaries_and_warn_if_not_converged(spark):
    rng = random.Random(10)
    seconds = [*range(0, 200), *range(290, 400, 2), *range(9000, 9050)]
    values = [
        (rng.gauss(0.3 * (second // 30 % 3), 0.3), rng.lognormvariate(0, 1))
        for second in seconds
    ]
    results = []
    for start in (MIDNIGHT_MS, MIDNIGHT_MS - 105_000):
        rows = [
            window("X", start + second * 1000, *value)
            for second, value in zip(seconds, values, strict=True)
        ]
        with pytest.warns(RuntimeWarning, match="not converged"):
            labelled_df = regimes.label_regimes(
                windows(spark, rows), max_iterations=2, tolerance=0
            )
        results.append(
            [(row[1] - start, *row[3:]) for row in collect_rows(labelled_df)]
        )
    assert_same_rows(*results)
