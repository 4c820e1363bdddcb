"""Tests comparing queries over the recorded topic with a record-at-a-time reference implementation."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests import plain
from tests.builders import at
from tests.compare import assert_same_rows, collect_rows, fetch_duckdb_rows
from tiltbook.functions.clock import is_hour_label
from tiltbook.plans import archive, inputs, inputs_sql, topic, topic_sql
from tiltbook.sources.tables import read_table


@pytest.fixture(scope="module")
def recorded(spark, data_dir):
    rows = sorted(
        set(collect_rows(read_table(spark, data_dir, "book_messages"))),
        key=lambda row: (row[1], row[0]),
    )
    return [
        (partition, offset, received_at, value, plain.decode(value))
        for offset, partition, received_at, _, value in rows
    ]


def is_valid(record):
    number_pattern = re.compile(
        r" *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *"
    )
    return isinstance(record, tuple) and all(
        number_pattern.fullmatch(t) for level in record[3] + record[4] for t in level
    )


def windows(records):
    latest_by_window = {}
    for symbol, event_time, update_id, *sides in records:
        key = symbol, event_time // 1000 * 1000
        if key not in latest_by_window or update_id > latest_by_window[key][0]:
            latest_by_window[key] = update_id, sides
    for (symbol, start), (_, sides) in latest_by_window.items():
        weighted_sums = [0.0, 0.0]
        for index, side in enumerate(sides):
            for rank, (_, quantity) in enumerate(side[:10]):
                weighted_sums[index] += float(quantity) * (1.0 - rank * 0.1)
        bids, asks = weighted_sums
        yield symbol, start, start + 1000, (
            (bids - asks) / (bids + asks) if bids + asks else 0.0
        ), bids, asks


def archived(row):
    rounded_metrics = [
        (
            float(Decimal(repr(value)).quantize(Decimal(precision), ROUND_HALF_UP))
            if math.isfinite(value)
            else value
        )
        for value, precision in zip(row[3:], ("1e-6", "1e-4", "1e-4"), strict=True)
    ]
    return *row[:3], *rounded_metrics, f"{at(row[1]):%Y-%m-%d--%H}"


def test_decode_book_events(spark, data_dir, recorded):
    expected = [(*row[:2], *row[4]) for row in recorded if isinstance(row[4], tuple)]
    assert_same_rows(topic.decode_book_events(spark, data_dir), expected)


def test_decodes_all_registered_schema_versions(spark, data_dir):
    schemas = dict(collect_rows(read_table(spark, data_dir, "writer_schemas")))
    messages = set(collect_rows(read_table(spark, data_dir, "versioned_messages")))
    expected = [
        (row[1], row[0], *event)
        for row in messages
        if (event := plain.resolve(row[4], schemas))
    ]
    assert len({row[2] for row in expected}) > 3
    assert_same_rows(topic.decode_versioned_messages(spark, data_dir), expected)


def test_dead_letters(spark, data_dir, recorded):
    expected = [
        (
            partition,
            offset,
            record if isinstance(record, str) else "bad_number",
            None if value is None else value.hex(),
        )
        for partition, offset, _, value, record in recorded
        if not is_valid(record)
    ]
    assert_same_rows(topic.dead_letters(spark, data_dir), expected)


def test_write_book_topic(spark, data_dir):
    messages = sorted(collect_rows(topic.write_book_topic(spark, data_dir)))
    assert_same_rows(
        [row[:3] for row in messages],
        fetch_duckdb_rows(data_dir, topic_sql.ENCODE_BOOK_EVENTS),
    )
    assert len({row[3:] for row in messages}) == len(messages)
    for key in {row[1] for row in messages}:
        partition_offsets = [row[3:] for row in messages if row[1] == key]
        assert partition_offsets == sorted(partition_offsets)
        assert 0 <= partition_offsets[0][0] == partition_offsets[-1][0] < 12


def test_topic_to_imbalance(spark, data_dir, recorded):
    records = [row[4] for row in recorded if is_valid(row[4])]
    max_event_time = max(record[1] for record in records)
    closed_windows = sorted(
        row for row in windows(records) if row[2] + 2000 <= max_event_time
    )
    latest_start_by_symbol = dict(row[:2] for row in closed_windows)
    expected = [
        (*archived(row), latest_start_by_symbol[row[0]] == row[1])
        for row in closed_windows
    ]
    assert_same_rows(topic.topic_to_imbalance(spark, data_dir), expected)


def test_live_archive_report(spark, data_dir, recorded):
    select_sql = "SELECT symbol, folder, window_start, imbalance FROM sound"
    archive_rows = fetch_duckdb_rows(
        data_dir, inputs_sql.query(inputs_sql.HISTORY_CTES, select_sql)
    )
    records = [row[4] for row in recorded if is_valid(row[4])]
    max_event_time = max(record[1] for record in records)
    for row in map(archived, windows(records)):
        if row[2] + 2000 <= max_event_time and all(map(math.isfinite, row[3:6])):
            archive_rows.append((row[0], row[6], row[1], row[3]))
    groups = {}
    for symbol, hour, *window in archive_rows:
        if is_hour_label(hour) and hour >= "2026-06-01--00":
            groups.setdefault((symbol, hour), []).append(window)
    expected = []
    for key, group_rows in groups.items():
        starts, values = zip(*group_rows, strict=True)
        mean = sum(values) / len(values)
        expected.append(
            (
                *key,
                len(starts),
                len(set(starts)),
                min(starts),
                max(starts),
                mean,
                min(values),
                max(values),
            )
        )
    assert_same_rows(archive.live_archive_report(spark, data_dir), expected)


def test_resume_imbalance_job(spark, data_dir, recorded):
    valid = [
        (received_at < inputs.CUTOFF, record)
        for _, _, received_at, _, record in recorded
        if is_valid(record)
    ]
    first_watermark = (
        max(record[1] for before_cutoff, record in valid if before_cutoff) - 2000
    )
    final_watermark = max(record[1] for _, record in valid) - 2000
    on_time = [
        record
        for before_cutoff, record in valid
        if before_cutoff or record[1] // 1000 * 1000 + 1000 > first_watermark
    ]
    expected = [
        (*row, 1 if row[2] <= first_watermark else 2)
        for row in windows(on_time)
        if row[2] <= final_watermark
    ]
    assert_same_rows(topic.resume_imbalance_job(spark, data_dir), expected)


def test_replay_into_history(spark, data_dir, recorded):
    history = fetch_duckdb_rows(
        data_dir, inputs_sql.query(inputs_sql.HISTORY_CTES, "SELECT * FROM history")
    )
    merged = {row[:2]: (*row, archived(row)[-1], "kept") for row in history}
    for row in windows(row[4] for row in recorded if is_valid(row[4])):
        if all(map(math.isfinite, row[3:])):
            merged[row[:2]] = *archived(row), (
                "replaced" if row[:2] in merged else "inserted"
            )
    assert_same_rows(topic.replay_topic_into_history(spark, data_dir), merged.values())
