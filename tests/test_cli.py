import json

import pytest

from tests import plain
from tests.builders import (
    ZERO_QUANTITY,
    at,
    diff,
    make_book_event,
    snapshot,
    table,
    window,
)
from tests.compare import assert_same_rows, collect_rows
from tiltbook import cli
from tiltbook.jobs.book_store import BookStore
from tiltbook.sources.archive import read_csv_archive
from tiltbook.sources.history import read_parquet_archive
from tiltbook.sources.latest import LatestTable
from tiltbook.sources.topic import EVENT_SCHEMA


def run(spark, command):
    cli.run_job(spark, cli.build_parser().parse_args(command.split()))


def test_published_messages_feed_the_imbalance_job(spark, tmp_path):
    diffs = [diff(seq, seq, seq, bids=f"100:{seq}") for seq in range(1, 16)]
    frames = plain.to_frames([snapshot(0, asks="101:4")], diffs)
    table(spark, "feed_capture", frames).write.parquet(f"{tmp_path}/capture")
    (tmp_path / "schemas.json").write_text(json.dumps({"writers": {"9": EVENT_SCHEMA}}))

    run(
        spark,
        f"publish-feed --input {tmp_path}/capture --output {tmp_path}/feed --schema-id 9",
    )
    run(
        spark,
        f"imbalance --input {tmp_path}/feed/messages --output {tmp_path}/job --checkpoint {tmp_path}/progress "
        f"--schemas {tmp_path}/schemas.json",
    )
    latest_df = LatestTable(spark, f"{tmp_path}/job/latest").read().drop("outcome")
    assert collect_rows(latest_df) == [("X", 12_000, 13_000, 0.5, 12.0, 4.0)]


def test_live_messages_feed_the_imbalance_job(spark, tmp_path):
    diffs = [diff(seq, seq, seq, bids=f"100:{seq}") for seq in range(1, 16)]
    frames = plain.to_frames([snapshot(0, asks="101:4")], diffs)
    for batch in (frames[:5], frames[5:]):
        table(spark, "feed_capture", batch).write.mode("append").parquet(
            f"{tmp_path}/capture"
        )
        run(
            spark,
            f"live-books --input {tmp_path}/capture --output {tmp_path}/feed --checkpoint {tmp_path}/one",
        )
        run(
            spark,
            f"imbalance --input {tmp_path}/feed/messages --output {tmp_path}/job --checkpoint {tmp_path}/two",
        )
    latest_df = LatestTable(spark, f"{tmp_path}/job/latest").read().drop("outcome")
    assert collect_rows(latest_df) == [("X", 12_000, 13_000, 0.5, 12.0, 4.0)]


def test_large_batch_writes_one_json_line_per_closed_window(spark, tmp_path, capsys):
    rows = [
        *[make_book_event(n, n * 1000) for n in range(53)],
        make_book_event(99, 2**63 - 1),
    ]
    table(spark, "book_events", rows).write.parquet(f"{tmp_path}/in")
    run(
        spark,
        f"windows --input {tmp_path}/in --output {tmp_path}/out --checkpoint {tmp_path}/c --file-format json",
    )
    lines = [
        json.loads(row.value) for row in spark.read.text(f"{tmp_path}/out").collect()
    ]
    assert sorted(line["window_start"] for line in lines) == list(
        range(0, 50_000, 1000)
    )
    batches = map(json.loads, capsys.readouterr().out.splitlines())
    reports = [(batch["watermark"], batch["off_the_clock"]) for batch in batches]
    assert reports == [(None, 1), ("1970-01-01T00:00:50.000Z", 0)]


def test_streaming_job_and_batch_query_write_parquet(spark, tmp_path):
    events_path = f"{tmp_path}/book_events.parquet"
    table(
        spark, "book_events", [make_book_event(1, 1000), make_book_event(2, 9000)]
    ).write.parquet(events_path)
    run(
        spark,
        f"silences --input {events_path} --output {tmp_path}/spells --checkpoint {tmp_path}/stored",
    )
    run(spark, f"query latest_per_symbol --input {tmp_path} --output {tmp_path}/latest")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/spells")) == [
        ("X", 1000, 1000, 1)
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/latest")) == [
        ("X", 9000, 10_000, 0.0, 1.0, 1.0)
    ]


def test_stop_file_drains_and_stops_interval_triggered_job(spark, tmp_path):
    table(
        spark, "book_events", [make_book_event(1, 1000), make_book_event(2, 9000)]
    ).write.parquet(f"{tmp_path}/in")
    (tmp_path / cli.STOP_FILE).touch()
    command = f"windows --input {tmp_path}/in --output {tmp_path}/out --checkpoint {tmp_path} --interval".split()
    cli.run_job(spark, cli.build_parser().parse_args([*command, "1 hour"]))
    assert not spark.streams.active
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1


def test_streaming_job_requires_checkpoint(capsys):
    with pytest.raises(SystemExit):
        cli.main(["alerts", "--input", "events", "--output", "alerts"])
    assert "--checkpoint" in capsys.readouterr().err


def test_streaming_job_reports_dropped_late_rows_per_batch(spark, tmp_path, capsys):
    reports = []
    for rows in (
        [make_book_event(1, 1000), make_book_event(2, 9000)],
        [make_book_event(3, 1500)],
        [],
    ):
        if rows:
            table(spark, "book_events", rows).write.mode("append").parquet(
                f"{tmp_path}/events"
            )
        run(
            spark,
            f"windows --input {tmp_path}/events --output {tmp_path}/windows --checkpoint {tmp_path}/progress",
        )
        batches = map(json.loads, capsys.readouterr().out.splitlines())
        reports.append(
            [(batch["batch"], batch["dropped_as_late"]) for batch in batches]
        )
    assert reports == [[(0, 0), (1, 0)], [(2, 1)], []]


def test_overlapping_capture_batches_are_ingested_and_merged_without_duplicates(
    spark, tmp_path
):
    diffs = [
        diff(1, 1, 1, bids="100:1"),
        diff(2, 2, 2, bids="99:2"),
        diff(3, 3, 3, bids=f"100:{ZERO_QUANTITY}"),
    ]
    # The truncated frame is synthetic test data.
    frames = [
        (999, at(0), "x", 1, "diff", '{"E":'),
        *plain.to_frames([snapshot(0, asks="101:4")], diffs),
    ]
    for index, batch in enumerate([frames[:-1], frames]):
        table(spark, "feed_capture", batch).write.parquet(f"{tmp_path}/part{index}")
        run(
            spark,
            f"triage-feed --input {tmp_path}/part{index} --output {tmp_path}/landed",
        )
        run(
            spark,
            f"merge-levels --input {tmp_path}/part{index} --output {tmp_path}/levels",
        )
    row_counts = [
        spark.read.parquet(f"{tmp_path}/landed/{name}").count()
        for name in ("diffs", "snapshots", "rejected")
    ]
    assert row_counts == [3, 1, 1]
    merged_df = BookStore(spark, f"{tmp_path}/levels").levels()
    assert_same_rows(
        merged_df, [("x", 1, "bid", "99", "2", 2), ("x", 1, "ask", "101", "4", 0)]
    )


def test_events_are_archived_and_latest_values_expire_after_ttl(spark, tmp_path):
    table(
        spark,
        "book_events",
        [make_book_event(1, 1000, symbol="OLD"), make_book_event(2, 9000)],
    ).write.parquet(f"{tmp_path}/events")
    run(spark, f"archive-events --input {tmp_path}/events --output {tmp_path}")
    run(
        spark,
        f"refresh-latest --input {tmp_path}/events --output {tmp_path}/latest --ttl-ms 8000",
    )
    expected = [window("OLD", 1000, 0), window("X", 9000, 0)]
    assert_same_rows(
        read_csv_archive(spark, f"{tmp_path}/csv").drop("dt_hour"), expected
    )
    assert_same_rows(
        read_parquet_archive(spark, f"{tmp_path}/parquet").drop("dt_hour"), expected
    )
    assert_same_rows(
        LatestTable(spark, f"{tmp_path}/latest").read().drop("outcome"), expected[1:]
    )


def test_conf_options_are_passed_to_spark_session(monkeypatch):
    captured_confs = []
    monkeypatch.setattr(
        cli, "build_session", lambda name, conf: captured_confs.append(conf)
    )
    monkeypatch.setattr(cli, "run_job", lambda spark, arguments: None)
    cli.main(
        "backfill --input a --output b --conf spark.one=1 --conf spark.two=x=y".split()
    )
    assert captured_confs == [{"spark.one": "1", "spark.two": "x=y"}]
