"""Tests for watermarks, restarts and retries in streaming queries over book events."""

import math
from functools import partial

import pytest

from tests.builders import MIDNIGHT_MS, make_book_event, leaning, levels, table
from tests.compare import assert_same_rows
from tests.streams import collect_output_per_run, delete_last_commit
from tiltbook.sources.tables import append_and_stream, read_or_empty
from tiltbook.streaming import signals, windows
from tiltbook.streaming.runner import Runner


def run_with_retries(spark, tmp_path, job, query_name, batches):
    runner = Runner(f"{tmp_path}/checkpoint")
    for rows in batches:
        job(
            append_and_stream(table(spark, "book_events", rows), f"{tmp_path}/inbox"),
            str(tmp_path),
            runner,
        )
        delete_last_commit(runner, query_name)


def test_windows_emit_once_and_drop_late_events(spark, tmp_path):
    def make_event(symbol, event_time, update_id):
        return make_book_event(
            update_id, event_time, update_id, bids=f"1:{update_id}", symbol=symbol
        )

    def select_latest_bids(events):
        return windows.second_imbalance(events).select(
            "symbol", "window_start", "weighted_bids"
        )

    batches = [
        [
            make_event("A", 10_100, 1),
            make_event("A", 12_999, 2),
            make_book_event(9, 99_000, bids="bad:1"),
        ],
        [make_event("A", 10_200, 3), make_event("B", 13_000, 4)],
        [
            make_event("A", 10_300, 5),
            make_event("C", 10_999, 7),
            make_event("B", 20_000, 6),
        ],
    ]
    assert collect_output_per_run(spark, tmp_path, select_latest_bids, batches) == [
        [],
        [("A", 10_000, 3.0)],
        [("A", 12_000, 2.0), ("B", 13_000, 4.0)],
    ]


def test_minute_bars_wait_for_watermark_and_skip_non_finite_values(spark, tmp_path):
    batches = [
        [
            leaning(1, 60_000, 0.5),
            leaning(2, 70_000, -0.5),
            make_book_event(3, 80_000, bids="1:NaN"),
            leaning(4, 121_999, 0),
        ],
        [leaning(5, 119_500, 0.75), leaning(6, 122_000, 0, symbol="Y")],
    ]
    bars = collect_output_per_run(spark, tmp_path, windows.minute_bars, batches)
    assert bars == [[], [("X", 60_000, 3, 0.5, 0.75, -0.5, 0.75, 0.25)]]


def test_sliding_windows_deduplicate_rows(spark, tmp_path):
    event = leaning(1, 20_500, 0.5)
    batches = [
        [event, event],
        [event, leaning(2, 22_000, -0.25), leaning(3, 26_000, 0, symbol="Y")],
    ]
    assert collect_output_per_run(
        spark, tmp_path, windows.sliding_imbalance, batches
    ) == [
        [],
        [
            ("X", 12_000, 22_000, 1, 0.5, 0.5, 0.5),
            ("X", 14_000, 24_000, 2, 0.125, -0.25, 0.5),
        ],
    ]


def test_session_window_closes_when_gap_exceeds_five_seconds(spark, tmp_path):
    batches = [
        [
            make_book_event(1, 10_000, 8),
            make_book_event(2, 15_000, 3),
            make_book_event(3, 20_001, 9),
            make_book_event(4, 21_999, symbol="Y"),
        ],
        [make_book_event(5, 22_000, symbol="Y")],
        [make_book_event(6, 27_001, symbol="Z")],
    ]
    assert collect_output_per_run(
        spark, tmp_path, windows.activity_spells, batches
    ) == [
        [],
        [("X", 10_000, 15_000, 8)],
        [("X", 20_001, 20_001, 9)],
    ]


def test_late_event_does_not_split_emitted_session_window(spark, tmp_path):
    batches = [
        [make_book_event(1, 10_000), make_book_event(2, 17_000, symbol="Y")],
        [make_book_event(3, 12_000), make_book_event(4, 30_000, symbol="Y")],
    ]
    sessions = collect_output_per_run(spark, tmp_path, windows.activity_spells, batches)
    assert sessions == [[("X", 10_000, 10_000, 1)], [("Y", 17_000, 17_000, 1)]]


@pytest.mark.parametrize(
    ("aggregate", "starts"),
    [
        (windows.second_imbalance, [-60_000]),
        (windows.sliding_imbalance, [-68_000, -66_000, -64_000, -62_000, -60_000]),
        (
            partial(windows.sliding_imbalance, length=22_000, step=11_000),
            [-77_000, -66_000],
        ),
        (windows.activity_spells, [-60_000]),
    ],
)
def test_pre_epoch_events_are_assigned_to_correct_windows(
    spark, tmp_path, aggregate, starts
):
    (rows,) = collect_output_per_run(
        spark,
        tmp_path,
        aggregate,
        [
            [
                make_book_event(1, -60_000),
                make_book_event(2, -30_000),
                make_book_event(3, -(2**63)),
            ]
        ],
    )
    assert [row[1] for row in rows] == starts


def test_books_are_deduplicated_across_batches(spark, tmp_path):
    batches = [
        [
            make_book_event(2, 5000, bids="1:2"),
            make_book_event(1, 5000, bids="1:1"),
            make_book_event(0, 5000, bids="bad:0"),
        ],
        [make_book_event(3, 5000, bids="1:3"), make_book_event(4, 5001, bids="1:4")],
        [make_book_event(5, 5001, bids="1:5"), make_book_event(6, 3000)],
    ]
    run_with_retries(spark, tmp_path, signals.pass_distinct_books, "distinct", batches)
    books = read_or_empty(spark, f"{tmp_path}/books", signals.DISTINCT_BOOKS_SCHEMA)
    assert_same_rows(
        books.select("arrival_seq", "bids"), [(1, levels("1:1")), (4, levels("1:4"))]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/late").select("arrival_seq"), [(6,)]
    )


def test_changes_are_emitted_once_across_hours_and_restarts(spark, tmp_path):
    values = [0.5, 0.5000001, 0.25, 0.25, math.nan, math.nan, 0.0, -1e-9, 0.5]
    event_times = [MIDNIGHT_MS + index * 1_500_000 for index in range(len(values))]
    rows = [leaning(seq, event_times[seq], value) for seq, value in enumerate(values)]
    run_with_retries(
        spark,
        tmp_path,
        signals.push_changes,
        "windows",
        [rows[:2], rows[2:6], rows[6:]],
    )
    changes = [(0, 0.5, None), (2, 0.25, 0.5), (4, math.nan, 0.25), (6, 0.0, math.nan)]
    expected = [("X", event_times[index] + 1000, *change) for index, *change in changes]
    assert_same_rows(
        read_or_empty(spark, f"{tmp_path}/changes", signals.CHANGES_SCHEMA), expected
    )


def test_sustained_pressure_alerts_once_across_batch_boundaries(spark, tmp_path):
    values = [
        0.5,
        0.75,
        1.0,
        0.5,
        0.5,
        -0.5,
        -0.5,
        None,
        -0.5,
        -0.5,
        -0.75,
        math.nan,
        0.5,
        0.5,
        0.25,
        0,
        0,
        0,
    ]
    start = MIDNIGHT_MS - 2000
    rows = [
        leaning(seq, start + seq * 1000, value)
        for seq, value in enumerate(values)
        if value is not None
    ]
    run_with_retries(
        spark,
        tmp_path,
        signals.raise_pressure_alerts,
        "windows",
        [rows[:5], rows[5:6], rows[6:]],
    )
    assert_same_rows(
        read_or_empty(spark, f"{tmp_path}/alerts", signals.ALERTS_SCHEMA),
        [
            ("X", start, "bid", start + 3000, 1.0),
            ("X", start + 8000, "ask", start + 11_000, -0.75),
        ],
    )


def test_processing_time_query_stays_active_and_preserves_session_config(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    events = append_and_stream(
        table(
            spark, "book_events", [make_book_event(1, 1000), make_book_event(2, 9000)]
        ),
        f"{tmp_path}/inbox",
    )
    runner = Runner(f"{tmp_path}/checkpoint", interval="100 milliseconds")
    query = runner.to_table(
        windows.second_imbalance(events), "windows", f"{tmp_path}/windows"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert spark.read.parquet(f"{tmp_path}/windows").count() == 1
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def store_windows(events, output, runner):
    runner.to_table(windows.second_imbalance(events), "windows", output)


@pytest.mark.parametrize(
    "job", [store_windows, signals.pass_distinct_books, signals.push_changes]
)
def test_rejects_output_directory_from_another_checkpoint(spark, tmp_path, job):
    events = append_and_stream(
        table(
            spark, "book_events", [make_book_event(1, 1000), make_book_event(2, 9000)]
        ),
        f"{tmp_path}/inbox",
    )
    job(events, f"{tmp_path}/output", Runner(f"{tmp_path}/first"))
    with pytest.raises(ValueError, match="choose a new output folder"):
        job(events, f"{tmp_path}/output", Runner(f"{tmp_path}/second"))
