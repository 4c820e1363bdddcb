"""Tests for JSON feed parsing and the batch and streaming jobs that consume the feed."""

import pytest
from pyspark.sql.functions import count, spark_partition_id

from tests import plain
from tests.builders import ZERO_QUANTITY, at, diff, snapshot, table
from tests.compare import assert_same_rows, collect_rows
from tests.streams import delete_last_commit
from tiltbook.execution import session_settings
from tiltbook.functions.clock import DAY_MS
from tiltbook.jobs.book_store import SKIPPED_DIFFS_SCHEMA, BookStore
from tiltbook.jobs.feed import backfill_imbalance, publish_feed
from tiltbook.operators.replay import publish_books
from tiltbook.operators.sequencing import ENTRIES_PER_TASK
from tiltbook.sources.feed import (
    build_feed_log,
    read_diffs,
    read_snapshots,
    rejected_frames,
)
from tiltbook.sources.history import read_hourly_table
from tiltbook.sources.latest import LatestTable
from tiltbook.sources.tables import append_and_stream, read_or_empty
from tiltbook.streaming.books import (
    publish_live_books,
    request_resyncs,
    serve_live_imbalance,
)
from tiltbook.streaming.runner import Runner

SNAPSHOTS, DIFFS = plain.random_sessions(seed=2)
STATUSES, BOOKS = plain.replay(SNAPSHOTS, DIFFS)
FRAMES = plain.to_frames(SNAPSHOTS, DIFFS)
MESSAGES = [(2 * seq, plain.encode(*book)) for seq, _, *book in BOOKS]
GAPS = [(2 * seq,) for seq, status in STATUSES.items() if status == "gap"]


def make_feed_capture_df(spark, kind, payloads):
    return table(
        spark,
        "feed_capture",
        [(seq, at(seq), "x", 1, kind, payload) for seq, payload in enumerate(payloads)],
    )


def deliveries(spark, tmp_path):
    """Stream the capture in batches: the first has no snapshots, and later ones contain duplicate frames and snapshots."""
    second_snapshot = (
        10**6,
        at(10**6),
        SNAPSHOTS[0][2],
        0,
        "snapshot",
        '{"lastUpdateId":9999,"bids":[],"asks":[]}',
    )
    for batch in (FRAMES[:40], FRAMES[30:170], [*FRAMES[100:], second_snapshot]):
        yield append_and_stream(
            table(spark, "feed_capture", batch), f"{tmp_path}/inbox"
        )


def test_feed_log_is_partitioned_by_entry_count(spark):
    side = " ".join(f"{price}:1" for price in range(1, 49))
    snapshots = [snapshot(0, session=session) for session in range(200)]
    diffs = [diff(session, 1, 1, side, session=session) for session in range(200)]
    with session_settings(spark, {ENTRIES_PER_TASK: "500"}):
        log = build_feed_log(
            table(spark, "feed_capture", plain.to_frames(snapshots, diffs))
        )
    partition_sizes = [
        size
        for _, size in collect_rows(
            log.diffs().groupBy(spark_partition_id()).agg(count("status"))
        )
    ]
    assert sum(partition_sizes) == 200
    assert max(partition_sizes) <= 40


def test_diff_frames_are_parsed_strictly(spark):
    valid = '{"E":1,"U":2,"u":3,"b":[["1.5","2"]],"a":[]}'
    accepted = [
        valid,
        ' { "a" : [ ], "u":3, "e":"x", "B":7, "b":[ [ "1.5" , "\\u0032" ] ], "U":2, "E":1 } ',
        valid.replace("{", '{"more":{"b":[1,2]},"note":"1,2",'),
    ]
    # The malformed frames are synthetic.
    replacements = [
        ('"E":1', '"E":"1"'),
        ('"E":1', '"E":1.0'),
        ('"E":1', '"e":1'),
        ('"u":3', '"u":null'),
        ('"u":3', '"u":9223372036854775808'),
        ('"1.5"', "1.5"),
        ('"2"', "2"),
        ('"2"', '"2","3"'),
        (',"2"', ""),
        ('"a":[]', '"a":"[]"'),
        ('"a":[]', '"a":[null]'),
        ('"a":[]', '"a":["1","2"]'),
        ('"a":[]', '"a":{}'),
        ('"', "'"),
    ]
    rejected = [
        None,
        "",
        "null",
        valid[:-1],
        valid + "x",
        valid + "]",
        valid + valid,
        f"[{valid}]",
        f"{valid},{valid}",
    ]
    rejected += [valid.replace(old, new) for old, new in replacements]
    frames_df = make_feed_capture_df(spark, "diff", accepted + rejected)
    expected = [
        (seq, "x", 1, 1, 2, 3, [("1.5", "2")], []) for seq in range(len(accepted))
    ]
    assert_same_rows(
        read_diffs(frames_df.union(frames_df)).drop("received_at"), expected
    )
    assert_same_rows(
        rejected_frames(frames_df.union(frames_df)).select("payload"),
        [(payload,) for payload in rejected],
    )


def test_rejected_frames_report_first_validation_error(spark):
    payload = '{"lastUpdateId":1,"bids":[["2","1"]],"asks":[]}'
    # The malformed frames are synthetic.
    cases = [
        ("ping", "", "unknown_kind"),
        ("diff", None, "empty"),
        ("snapshot", " ", "empty"),
        ("snapshot", payload[:-1], "bad_json"),
        ("snapshot", payload + payload, "bad_json"),
        ("snapshot", "[1]", "bad_json"),
        ("snapshot", '{"error":429}', "missing_key"),
        ("diff", payload, "missing_key"),
        ("snapshot", payload.replace('"2"', '"-2"'), "bad_value"),
        ("snapshot", payload.replace(":1,", ":null,"), "bad_value"),
        ("snapshot", payload, None),
        ("snapshot", payload, None),
    ]
    frames_df = table(
        spark,
        "feed_capture",
        [(seq, at(seq), "x", 1, *case[:2]) for seq, case in enumerate(cases)],
    )
    assert_same_rows(
        rejected_frames(frames_df).select("kind", "payload", "reason"),
        [case for case in cases if case[2]],
    )


def test_read_snapshots_keeps_first_valid_snapshot(spark):
    template = '{"lastUpdateId":%d,"bids":[["2","0"],["2","1"]],"asks":[]}'
    snapshots_df = read_snapshots(
        make_feed_capture_df(
            spark, "snapshot", ['{"error":429}', template % 9, template % 5]
        )
    )
    assert collect_rows(snapshots_df.drop("received_at")) == [
        ("x", 1, 1, 9, [("2", "0"), ("2", "1")], [])
    ]


def test_republishing_does_not_duplicate_messages_or_gaps(
    spark, whole_or_sliced, tmp_path
):
    for frames in (FRAMES[:200], FRAMES):
        publish_feed(table(spark, "feed_capture", frames), str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/messages").select("arrival_seq", "msg_value"),
        MESSAGES,
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/gaps").select("arrival_seq"), GAPS)


def test_backfill_is_idempotent(spark, tmp_path):
    results = []
    for _ in range(2):
        backfill_imbalance(table(spark, "feed_capture", FRAMES), str(tmp_path))
        latest = LatestTable(spark, f"{tmp_path}/latest").read().drop("outcome")
        results.append(
            (
                sorted(collect_rows(read_hourly_table(spark, f"{tmp_path}/history"))),
                sorted(collect_rows(latest)),
            )
        )
    assert results[0] == results[1]
    history, latest = results[0]
    assert [row[:2] for row in history] == sorted(
        {(book[2], book[3] // 1000 * 1000) for book in BOOKS}
    )
    assert dict(row[:2] for row in latest) == dict(row[:2] for row in history)


def test_live_books_recover_from_restarts_and_batch_retries(spark, tmp_path):
    runner = Runner(f"{tmp_path}/checkpoint")
    for index, stream_df in enumerate(deliveries(spark, tmp_path)):
        publish_live_books(stream_df, str(tmp_path), runner)
        if index == 1:
            delete_last_commit(runner, "books")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/messages").select("arrival_seq", "msg_value"),
        MESSAGES,
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/gaps").select("arrival_seq"), GAPS)


def test_live_books_with_sliced_sessions(spark, sliced, tmp_path):
    for stream_df in deliveries(spark, tmp_path):
        publish_live_books(stream_df, str(tmp_path), Runner(f"{tmp_path}/checkpoint"))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/messages").select("arrival_seq", "msg_value"),
        MESSAGES,
    )


def test_each_gap_emits_one_resync_request(spark, tmp_path):
    for stream_df in deliveries(spark, tmp_path):
        request_resyncs(stream_df, str(tmp_path), Runner(f"{tmp_path}/checkpoint"))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/gaps").select("arrival_seq"), GAPS)


def test_live_imbalance_preserves_book_and_window_state_across_runs(spark, tmp_path):
    diffs = [diff(seq, seq, seq, bids=f"100:{seq}") for seq in range(1, 17)]
    frames = plain.to_frames([snapshot(0, asks="101:4")], diffs)
    served_rows = []
    for batch in (frames[:-2], frames[-2:]):
        stream_df = append_and_stream(
            table(spark, "feed_capture", batch), f"{tmp_path}/inbox"
        )
        serve_live_imbalance(stream_df, str(tmp_path), Runner(f"{tmp_path}/checkpoint"))
        served_rows += collect_rows(
            LatestTable(spark, f"{tmp_path}/latest").read().drop("outcome")
        )
    assert served_rows == [
        ("X", 11_000, 12_000, 0.466667, 11.0, 4.0),
        ("X", 13_000, 14_000, 0.529412, 13.0, 4.0),
    ]


def test_live_imbalance_records_late_events(spark, tmp_path):
    diffs = [
        diff(seq, seq, seq, bids=f"100:{seq}", time=12_500 if seq == 16 else None)
        for seq in range(1, 17)
    ]
    frames = plain.to_frames([snapshot(0, asks="101:4")], diffs)
    runner = Runner(f"{tmp_path}/checkpoint")
    for batch in (frames[:-1], frames[-1:]):
        serve_live_imbalance(
            append_and_stream(table(spark, "feed_capture", batch), f"{tmp_path}/inbox"),
            str(tmp_path),
            runner,
        )
        delete_last_commit(runner, "books")
    assert collect_rows(
        LatestTable(spark, f"{tmp_path}/latest").read().select("weighted_bids")
    ) == [(12.0,)]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/late").select("event_time")
    ) == [(12_500,)]


@pytest.mark.parametrize(
    "job", [publish_live_books, request_resyncs, serve_live_imbalance]
)
def test_session_state_survives_two_idle_days_and_clock_skew(spark, tmp_path, job):
    snapshots = [snapshot(0, asks="101:4"), snapshot(0, session=2)]
    diffs = [
        *[diff(seq, seq, seq, bids=f"100:{seq}") for seq in range(1, 17)],
        diff(17, 99, 99),
    ]
    frames = [
        (
            seq,
            at(seq + (9000 * DAY_MS if session == 2 else 2 * DAY_MS * (seq > 24))),
            symbol,
            session,
            *rest,
        )
        for seq, _, symbol, session, *rest in plain.to_frames(snapshots, diffs)
    ]
    first_batch = [frame for frame in frames if frame[0] <= 24 or frame[3] == 2]
    for batch in (first_batch, [frame for frame in frames if frame not in first_batch]):
        stream_df = append_and_stream(
            table(spark, "feed_capture", batch), f"{tmp_path}/inbox"
        )
        job(stream_df, str(tmp_path), Runner(f"{tmp_path}/checkpoint"))
    if job is serve_live_imbalance:
        assert collect_rows(
            LatestTable(spark, f"{tmp_path}/latest").read().select("window_start")
        ) == [(13_000,)]
    else:
        assert collect_rows(
            spark.read.parquet(f"{tmp_path}/gaps").select("received_id")
        ) == [(99,)]
    if job is publish_live_books:
        expected = [
            (plain.encode(*book),) for _, _, *book in plain.replay(snapshots, diffs)[1]
        ]
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/messages").select("msg_value"), expected
        )


def test_out_of_order_diffs_are_recorded_as_skipped(spark, tmp_path):
    store = BookStore(spark, str(tmp_path))
    snapshots_df = table(spark, "depth_snapshots", [snapshot(0)])
    store.merge(
        snapshots_df,
        table(spark, "depth_diffs", [diff(5, 1, 1, "1:1"), diff(9, 1, 1, session=2)]),
    )
    store.merge(
        snapshots_df.limit(0),
        table(spark, "depth_diffs", [diff(3, 2, 2, "2:1"), diff(8, 1, 1, session=2)]),
    )
    assert_same_rows(
        read_or_empty(spark, f"{tmp_path}/skipped", SKIPPED_DIFFS_SCHEMA),
        [("x", 1, 3, 5), ("x", 2, 8, 9)],
    )
    assert collect_rows(store.levels().select("price")) == [("1",)]


def test_incremental_load_does_not_read_or_write_unaffected_buckets(
    spark, no_retention, tmp_path
):
    snapshots_df = table(
        spark,
        "depth_snapshots",
        [snapshot(0, "1:1", session=1), snapshot(0, "2:1", session=10**6)],
    )
    store = BookStore(spark, str(tmp_path))
    store.merge(snapshots_df.filter("session_id > 1"), table(spark, "depth_diffs", []))
    (unaffected_file,) = tmp_path.glob("loads/*/bucket=*/*.parquet")
    original_bytes = unaffected_file.read_bytes()
    # Corrupt the file so that any attempt to read it fails.
    unaffected_file.write_bytes(bytes(len(original_bytes)))
    for seq in (1, 2, 3):
        store.merge(
            snapshots_df.filter("session_id = 1"),
            table(spark, "depth_diffs", [diff(seq, seq, seq, f"1:{seq}")]),
        )
    unaffected_file.write_bytes(original_bytes)
    assert list(tmp_path.glob(f"loads/*/{unaffected_file.parent.name}/*.parquet")) == [
        unaffected_file
    ]
    assert len(list(tmp_path.glob("loads/*/bucket=*"))) == 3
    assert_same_rows(
        store.levels().select("price", "quantity"), [("1", "3"), ("2", "1")]
    )


def test_incremental_load_replays_only_affected_books(
    spark, whole_or_sliced, salted, tmp_path
):
    deep_bids = " ".join(f"{price}:1" for price in range(300, 0, -1))
    snapshots = [snapshot(0, deep_bids, session=1), snapshot(0, deep_bids, session=2)]
    diffs = [
        diff(seq, seq, seq, bids=f"{301 - seq}:{ZERO_QUANTITY} {seq}:7")
        for seq in range(1, 14)
    ]
    store = BookStore(spark, str(tmp_path))
    empty_snapshots_df = table(spark, "depth_snapshots", [])
    store.merge(
        table(spark, "depth_snapshots", snapshots),
        table(spark, "depth_diffs", diffs[:10]),
    )
    captured = {}

    def capture_replay(log):
        captured["replayed"] = collect_rows(
            log.rows.filter("bids is not null").select("session_id").distinct()
        )
        captured["books"] = collect_rows(publish_books(log))

    batch_df = table(spark, "depth_diffs", diffs[9:])
    store.advance(1, empty_snapshots_df, batch_df, batch_df, [capture_replay])
    assert captured["replayed"] == [(1,)]
    assert_same_rows(captured["books"], plain.replay(snapshots, diffs)[1])
    assert_same_rows(store.levels().groupBy("session_id").count(), [(1, 287), (2, 300)])


def test_incremental_load_rejects_stale_state_and_missing_sessions(spark, tmp_path):
    snapshots_df = table(spark, "depth_snapshots", [snapshot(0)])
    diffs_df = table(spark, "depth_diffs", [])
    store = BookStore(spark, str(tmp_path))
    store.merge(snapshots_df, diffs_df)
    with pytest.raises(FileNotFoundError, match="no complete version 1"):
        store.advance(2, snapshots_df, diffs_df, diffs_df)
    with pytest.raises(ValueError, match="arrivals must list"):
        store.advance(1, snapshots_df, diffs_df, diffs_df)
