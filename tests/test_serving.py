"""Tests for the latest-value table and the serving queries built on it."""

import math
from itertools import dropwhile

from tests.builders import MIDNIGHT_MS, at, make_book_event, table, window, windows
from tests.compare import assert_same_rows, collect_plan_row_counts, collect_rows
from tiltbook.functions.clock import HOUR_MS
from tiltbook.operators.serving import (
    build_lookup_responses,
    audit_lookups,
    build_feed_frames,
    build_gauges,
)
from tiltbook.plans import serving
from tiltbook.sources.latest import (
    LatestTable,
    compare_with_history,
    parse_stored_hashes,
    to_key_values,
)
from tiltbook.sources.versioned import VersionedTable

HASHES = [
    ("imbalance:detail:STRASSE", "imbalance", "0.487179"),
    ("imbalance:detail:STRASSE", "window_end", "3723000"),
    ("imbalance:detail:ODD", "imbalance", "NaN"),
    ("imbalance:detail:ODD", "weighted_bids", "n/a"),
    ("imbalance:detail:ODD", "window_end", "1.5"),
    ("imbalance:detail:lower", "unknown_field", "1"),
    ("imbalance:STRASSE", "", "0.487179"),
]


def test_lookups_normalize_symbol_case_and_report_misses(spark):
    raw_symbols = ["straße", "Odd", "lower", " ODD", None]
    requests_df = table(
        spark,
        "lookup_requests",
        [(index, at(0), symbol) for index, symbol in enumerate(raw_symbols)] * 2,
    )
    assert_same_rows(
        build_lookup_responses(
            requests_df, parse_stored_hashes(table(spark, "latest_hashes", HASHES))
        ),
        [
            (0, "STRASSE", 0, 3_723_000, 0.487179, 0.0, 0.0, None),
            (1, "ODD", 0, None, math.nan, None, 0.0, None),
            (2, *[None] * 6, "No data for lower"),
            (3, *[None] * 6, "No data for  ODD"),
        ],
    )


def test_only_positive_imbalance_is_bid_heavy(spark):
    assert_same_rows(
        build_gauges(parse_stored_hashes(table(spark, "latest_hashes", HASHES))),
        [
            ("STRASSE", 0.487179, 74.4, True, "01:02:03"),
            ("ODD", math.nan, math.nan, False, None),
            ("lower", 0.0, 50.0, False, "00:00:00"),
        ],
    )


def test_key_value_export_round_trip(spark):
    rows = [window("X", 1000, 0.487179, 2.9), window("y:z", -1000, math.nan, math.inf)]
    assert_same_rows(parse_stored_hashes(to_key_values(windows(spark, rows))), rows)


def test_upsert_ignores_stale_updates(spark, tmp_path):
    latest = LatestTable(spark, str(tmp_path))
    assert collect_rows(latest.read()) == []
    existing = [window(symbol, 5000, 0.1) for symbol in ("IDLE", "AHEAD", "SAME")]
    latest.load(windows(spark, [*existing, ("UNDATED", 0, None, 0.1, 1.0, 1.0)]))
    updates = [
        window("AHEAD", 4000, 0.9),
        window("SAME", 5000, 0.9),
        window("UNDATED", 0, 0.9),
        window("NEW", 0, 0.2),
    ]
    updates.append(window("NEW", 1000, 0.1234565, 0.00015))
    expected = [
        (*existing[0], "kept"),
        (*existing[1], "kept"),
        (*updates[1], "replaced"),
        (*updates[2], "replaced"),
        (*window("NEW", 1000, 0.123457, 0.0002), "inserted"),
    ]
    latest.upsert(windows(spark, updates))
    assert_same_rows(latest.read(), expected)
    latest.upsert(windows(spark, updates))
    assert_same_rows(latest.read().drop("outcome"), [row[:-1] for row in expected])


def test_compare_with_history_uses_latest_window(spark):
    served_rows = [window(symbol, 5000, 0.1) for symbol in "ABCDE"]
    history = [
        window("A", 0, 0.9),
        window("A", 5000, 0.1),
        window("B", 5000, 0.2),
        window("C", 6000, 0.1),
    ]
    history += [window("D", 4000, 0.1), window("F", 0, 0)]
    verdicts = [
        "agree",
        "differ",
        "store_behind",
        "archive_behind",
        "not_archived",
        "not_served",
    ]
    comparison_df = compare_with_history(
        windows(spark, served_rows), windows(spark, history)
    )
    assert_same_rows(
        comparison_df.select("symbol", "verdict"), zip("ABCDEF", verdicts, strict=True)
    )


def test_expiry_is_exclusive_and_idempotent(spark, tmp_path):
    latest = LatestTable(spark, str(tmp_path))
    rows = [
        window("NOW", 60_000, 0),
        window("JUST", 1000, 0),
        window("OLD", 0, 0),
        ("UNDATED", 0, None, 0.0, 0.0, 0.0),
    ]
    latest.load(windows(spark, rows))
    for _ in range(2):
        latest.expire(60_000)
        assert_same_rows(latest.read().drop("outcome"), rows[:2])
    latest.expire(60_000, now=100_000)
    assert_same_rows(latest.read().drop("outcome"), rows[:1])


def test_versioned_table_ignores_uncommitted_versions_and_prunes_only_its_own(
    spark, no_retention, tmp_path
):
    VersionedTable(spark, str(tmp_path), "id bigint").write(spark.range(1), 0)
    VersionedTable(spark, str(tmp_path), "id bigint").write(spark.range(99), 1)
    next(tmp_path.glob("v*1-*/_SUCCESS")).unlink()

    versioned_table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert (versioned_table.newest(), versioned_table.read().count()) == (0, 1)
    for version in range(1, 8):
        versioned_table.write(spark.range(version + 1), version)
    assert (versioned_table.newest(), versioned_table.read().count()) == (7, 8)
    assert (versioned_table.newest(before=7), versioned_table.newest(before=6)) == (
        6,
        0,
    )


def test_reader_snapshot_is_isolated_from_later_upserts(spark, tmp_path):
    latest = LatestTable(spark, str(tmp_path))
    latest.upsert(windows(spark, [window("X", 0, 0.5)]))
    snapshot_df = latest.read()
    for second in range(1, 8):
        latest.upsert(windows(spark, [window("X", second * 1000, 0)]))
    assert collect_rows(snapshot_df.select("imbalance")) == [(0.5,)]


def test_exported_values_preserve_sign_when_rounded_to_zero(spark, tmp_path):
    events = [
        make_book_event(1, 0, bids="1:1", asks="2:1.0000002"),
        make_book_event(2, 0, bids="1:-0.00001", symbol="Y"),
    ]
    table(spark, "book_events", events).write.parquet(f"{tmp_path}/book_events.parquet")
    exported = {
        row[:2]: row[2]
        for row in collect_rows(serving.latest_key_values(spark, str(tmp_path)))
    }
    assert (
        exported["imbalance:X", ""],
        exported["imbalance:detail:Y", "weighted_bids"],
    ) == ("-0.000000", "-0.0000")


def test_poll_rows_are_generated_once_after_final_shuffle(spark, data_dir):
    nodes = collect_plan_row_counts(serving.serve_feed_frames(spark, data_dir))
    frame_count = next(row_count for _, row_count in nodes if row_count is not None)
    below_join = dropwhile(lambda node: not node[0].endswith("Join"), nodes)
    assert all((row_count or 0) < frame_count / 2 for _, row_count in below_join)


def test_as_of_lookup_final_plan_has_no_shuffle_or_table_rescan(spark, data_dir):
    node_names = [
        name
        for name, _ in collect_plan_row_counts(serving.lookups_as_of(spark, data_dir))
    ]
    assert not any(name == "Exchange" or "parquet" in name for name in node_names)


def test_frames_and_lookups_across_hours_with_skewed_symbol(spark, salted):
    window_ends = [
        MIDNIGHT_MS + offset
        for offset in (-1000, 0, 1000, 5000, 2 * HOUR_MS, 2 * HOUR_MS + 3000)
    ]
    history_df = windows(spark, [window("X", end - 1000, 0) for end in window_ends])
    intervals = [
        (-3500, 2500),
        (-1, 0),
        (999, 2 * HOUR_MS + 4000),
        (HOUR_MS - 500, HOUR_MS + 400),
        (9 * HOUR_MS, 9 * HOUR_MS + 1001),
    ]
    intervals = [
        (n, MIDNIGHT_MS + opened, MIDNIGHT_MS + closed)
        for n, (opened, closed) in enumerate(intervals)
    ]
    subscriptions_df = table(
        spark,
        "feed_subscriptions",
        [(n, *map(at, interval), "x") for n, *interval in intervals],
    )
    polls = [
        (n, poll_time)
        for n, opened, closed in intervals
        for poll_time in range(opened, closed, 1000)
    ]
    expected = [
        (
            n,
            poll_time,
            max((end for end in window_ends if end <= poll_time), default=None),
        )
        for n, poll_time in polls
    ]
    frames_df = build_feed_frames(subscriptions_df, history_df).select(
        "subscription_id", "poll_time", "window_end"
    )
    assert_same_rows(frames_df, [row for row in expected if row[2]])
    requests_df = table(
        spark,
        "lookup_requests",
        [(n, at(poll_time), "x") for n, (_, poll_time) in enumerate(polls)],
    )
    responses_df = audit_lookups(requests_df, history_df).select(
        "request_id", "window_end"
    )
    assert_same_rows(responses_df, [(n, row[2]) for n, row in enumerate(expected)])
