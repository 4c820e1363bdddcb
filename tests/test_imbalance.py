import math

import pytest

from tests.builders import make_book_event, table, window, windows
from tests.compare import assert_same_rows, collect_rows
from tiltbook.functions import clock, formats
from tiltbook.operators import events, imbalance


def make_levels(*quantities):
    return [("1", str(quantity)) for quantity in quantities]


def test_event_imbalance_matches_hand_computed_values(spark):
    cases = [
        (make_levels(2, 1), make_levels(1), 1.9 / 3.9, 2.9, 1.0),
        (make_levels(1, 2, 3), make_levels(3, 2, 1), -0.4 / 10.8, 5.2, 5.6),
        (make_levels(*[1] * 12), [], 1.0, 5.5, 0.0),
        ([], make_levels(3), -1.0, 0.0, 3.0),
        (make_levels(*[1] * 10, 1000), make_levels(*[1] * 10), 0.0, 5.5, 5.5),
        ([], [], 0.0, 0.0, 0.0),
        (make_levels(1), make_levels(-1), 0.0, 1.0, -1.0),
        (make_levels(2), make_levels(-1), 3.0, 2.0, -1.0),
        (make_levels("NaN"), make_levels(1), math.nan, math.nan, 1.0),
        (make_levels("Infinity"), make_levels(" 1e1 "), math.nan, math.inf, 10.0),
    ]
    rows = [
        make_book_event(seq, 0, bids=bids, asks=asks)
        for seq, (bids, asks, *_) in enumerate(cases)
    ]
    expected = [(seq, "X", 0, *case[2:]) for seq, case in enumerate(cases)]
    assert_same_rows(
        imbalance.event_imbalance(table(spark, "book_events", rows * 2)), expected
    )


def test_latest_book_uses_highest_update_id_then_earliest_arrival(spark):
    rows = [
        make_book_event(1, 1100, 7),
        make_book_event(2, 1200, 7),
        make_book_event(3, 1999, 6),
        make_book_event(4, 1500, 9, bids=[*make_levels(*[1] * 11), ("abc", "1")]),
        make_book_event(5, 2000, 5),
        make_book_event(6, -1, 1),
        make_book_event(7, 1100, 1, symbol="x"),
    ]
    latest_df = imbalance.latest_book_per_window(
        table(spark, "book_events", rows[::-1]).repartition(3)
    )
    assert_same_rows(
        latest_df.select("symbol", "window_start", "window_end", "arrival_seq"),
        [
            ("X", -1000, 0, 6),
            ("X", 1000, 2000, 1),
            ("X", 2000, 3000, 5),
            ("x", 1000, 2000, 7),
        ],
    )


def test_drops_events_with_any_null_or_malformed_number(spark):
    # The malformed levels are synthetic.
    invalid_sides = [
        None,
        [None],
        [("1", None)],
        [(None, "0")],
        [("0", "0"), ("", "1")],
        "1,5:1",
        "1:１２",
        "1.2.3:1",
    ]
    rows = [
        make_book_event(seq, 0, asks=side) for seq, side in enumerate(invalid_sides)
    ]
    rows += [
        make_book_event(20, None),
        make_book_event(21, 0, None),
        make_book_event(22, 0, symbol=None),
        make_book_event(23, 0, bids="+.5:5. 0:0", asks=""),
    ]
    typed_df = events.to_typed_books(table(spark, "book_events", rows))
    assert_same_rows(typed_df, [(23, "X", 0, 1, [(0.5, 5.0), (0.0, 0.0)], [])])


def test_quoted_events_exclude_invalid_books(spark):
    books = [
        ("100:1 100:2 99:1", "101:1 101:1"),
        ("100:1", ""),
        ("101:1", "101:1"),
        ("99:1 100:1", "101:1"),
        ("100:1", "102:1 101:1"),
        ("100:0", "101:1"),
        ("100:NaN", "101:1"),
        ("100:1", "101:1 Infinity:1"),
    ]
    rows = [
        make_book_event(seq, 0, bids=bids, asks=asks)
        for seq, (bids, asks) in enumerate(books)
    ]
    quoted_df = events.filter_quoted_events(table(spark, "book_events", rows))
    assert collect_rows(quoted_df.select("arrival_seq", "mid", "spread")) == [
        (0, 100.5, 1.0)
    ]


@pytest.mark.parametrize(
    ("row", "archived", "logged"),
    [
        (
            window("X", 1000, 1.9 / 3.9, 2.9, 1),
            "0.487179,2.9000,1.0000",
            "0.4872 (bids=2.90, asks=1.00)",
        ),
        (
            window("X", 1000, -1e-9, 0.00015, 1e12),
            "-0.000000,0.0002,1000000000000.0000",
            None,
        ),
        (
            window("X", 1000, math.nan, math.inf, -math.inf),
            "NaN,Infinity,-Infinity",
            None,
        ),
    ],
)
def test_formats_archive_and_log_lines(spark, row, archived, logged):
    archive_line, log_line = (
        windows(spark, [row])
        .select(formats.format_archive_line(), formats.format_log_line())
        .first()
    )
    assert archive_line == f"X,1000,2000,{archived}"
    assert log_line.startswith(f"[X] window=1000~2000 | imbalance={logged or ''}")


def test_time_labels_use_utc_regardless_of_session_timezone(spark):
    times_df = spark.createDataFrame(
        [(-1,), (1_780_358_399_999,), (1_780_358_400_000,)], "millis bigint"
    )
    labelled_df = times_df.select(
        clock.hour_label("millis").alias("hour"),
        clock.time_of_day("millis").alias("time"),
    )
    assert collect_rows(labelled_df) == [
        ("1969-12-31--23", "23:59:59"),
        ("2026-06-01--23", "23:59:59"),
        ("2026-06-02--00", "00:00:00"),
    ]
