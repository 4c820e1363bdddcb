"""Tests for audits, market reports and streams on synthetic out-of-order, duplicate and invalid events."""

import random

import pytest

from tests.builders import MIDNIGHT_MS, make_book_event, table
from tests.compare import assert_matches_sql, collect_rows
from tiltbook.analytics.quality import late_events
from tiltbook.plans import market, streams, streams_sql
from tiltbook.plans.catalog import QUERIES
from tiltbook.sources.tables import table_path


@pytest.fixture(scope="module")
def events_dir(spark, tmp_path_factory):
    rng, rows = random.Random(6), []
    for seq in range(900):
        event_time = (
            MIDNIGHT_MS
            - 70_000
            + seq // 2 * 300
            - rng.choice([0] * 12 + [900, 2400, 3000, 40_000])
        )
        mid = 100 + rng.randrange(4)
        bids, asks = (
            " ".join(
                f"{mid + sign * level}:{rng.choice([0.01, 1, 7, 400])}"
                for level in range(1, rng.randint(2, 14))
            )
            for sign in (-1, 1)
        )
        bids = rng.choice([bids] * 20 + ["", "200:1", "99:-1", "NaN:1", "99:bad", None])
        symbol = rng.choice(["HOT"] * 6 + ["B", "C", "", None])
        rows.append(
            make_book_event(
                seq**2, event_time, seq // 7 + rng.randrange(2), bids, asks, symbol
            )
        )
    base_dir = str(tmp_path_factory.mktemp("events"))
    table(spark, "book_events", rows + rng.sample(rows, 90)).write.parquet(
        table_path(base_dir, "book_events")
    )
    return base_dir


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if QUERIES[name].__module__ == streams.__name__]
)
def test_streaming_queries_match_sql_on_multi_file_table(spark, events_dir, name):
    assert assert_matches_sql(
        QUERIES[name](spark, events_dir), events_dir, getattr(streams_sql, name.upper())
    )


def test_lateness_threshold_is_two_seconds_past_window_end(spark):
    rows = [
        make_book_event(1, 12_999, symbol="Y"),
        make_book_event(2, 99_000, bids="bad:1"),
        make_book_event(3, 10_000),
        make_book_event(4, 13_000, symbol="Y"),
        make_book_event(5, 10_999),
    ]
    assert collect_rows(late_events(table(spark, "book_events", rows))) == [
        (5, "X", 10_999, 11_000, 13_000, 0)
    ]
