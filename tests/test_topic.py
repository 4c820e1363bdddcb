"""Tests for the Kafka topic's wire format and its batch and streaming jobs."""

import random
import struct
import time

import pytest
from pyspark.sql.functions import col, lit

from tests import plain
from tests.builders import MIDNIGHT_MS, at, make_book_event, levels, message, table
from tests.compare import assert_same_rows, collect_rows
from tests.plain import encode_avro_long, encode_avro_string, encode
from tests.streams import delete_last_commit
from tiltbook.functions.avro import read_record
from tiltbook.functions.clock import HOUR_MS
from tiltbook.jobs.topic import publish_events, triage_messages
from tiltbook.sources.archive import (
    read_csv_lines,
    register_history_table,
    restore_hour_folders,
)
from tiltbook.sources.latest import LatestTable
from tiltbook.sources.tables import append_and_stream
from tiltbook.sources.topic import (
    EVENT_SCHEMA,
    RECORD_COLUMNS,
    TopicSchemas,
    audit_keys,
    decode_messages,
    encode_events,
    from_kafka_records,
    to_kafka_records,
    try_decode_messages,
)
from tiltbook.streaming.runner import Runner
from tiltbook.streaming.topic import land_messages, run_imbalance_job

BOOK = ("X", 1000, 7, levels("1.5:2"), [])


def make_messages_df(spark, values):
    return table(
        spark,
        "book_messages",
        [message(offset, value) for offset, value in enumerate(values)],
    )


def random_books(seed, count):
    rng = random.Random(seed)

    def random_string():
        return "".join(
            rng.choices("0123.é€\0", k=rng.choice([0, 3, 10, 63, 64, 9000] + [5] * 200))
        )

    def random_long():
        return rng.choice(
            [0, -1, 63, 64, 2**63 - 1, -(2**63), rng.randrange(-(2**40), 2**40)]
        )

    def random_levels():
        return [
            (random_string(), random_string())
            for _ in range(rng.choice([0, 1, 5, 20, 64, 70]))
        ]

    return [
        (
            random_string(),
            random_long(),
            random_long(),
            random_levels(),
            random_levels(),
        )
        for _ in range(count)
    ]


def test_encoding_matches_known_bytes(spark):
    events = table(spark, "book_events", [make_book_event(1, 1000, 7, "1.5:2", "")])
    assert (
        encode_events(events).first().msg_value.hex()
        == "00000001020258d00f0e0206312e3502320000"
    )


def test_encoding_matches_reference_encoder_and_rejects_nulls(spark):
    books = random_books(1, 150)
    rows = [
        make_book_event(seq, time, id_, bids, asks, symbol)
        for seq, (symbol, time, id_, bids, asks) in enumerate(books)
    ]
    rows += [
        make_book_event(900, None),
        make_book_event(901, 1, bids=None),
        make_book_event(902, 1, asks=[None]),
        make_book_event(903, 1, asks=[("1", None)]),
    ]
    encoded_df = encode_events(table(spark, "book_events", rows), schema_id=2**32 - 1)
    expected = [
        (seq, encode(*book, schema_id=2**32 - 1)) for seq, book in enumerate(books)
    ]
    assert_same_rows(encoded_df.select("topic_offset", "msg_value"), expected)


def test_decoding_matches_reference_decoder_on_valid_and_corrupt_messages(spark):
    rng = random.Random(2)
    values = [
        encode(*book, block=rng.choice([None, 1, 7]), sized=rng.random() < 0.5)
        for book in random_books(2, 200)
    ]
    # Inject synthetic corruption: truncation, overwritten bytes, unterminated varints and oversized block counts.
    for value in list(values):
        pos = rng.randrange(len(value))
        values += [
            value[:pos],
            value + b"\xff",
            value[:pos] + rng.randbytes(1) + value[pos + 1 :],
        ]
    header = encode(*BOOK)[:10]
    values += [
        None,
        b"",
        header[:5],
        header + b"\xff" * 30,
        header + encode_avro_long(2**62),
        header + encode_avro_long(-(2**63)),
    ]
    values += [
        encode(b"\xff", 1, 1, [], []),
        encode("X", 1, 1, [], [("1", b"\xed\xa0\x80")]),
    ]
    rng.shuffle(values)

    results = list(map(plain.decode, values))
    assert {"too_short", "bad_record"} < {
        result if isinstance(result, str) else "read" for result in results
    }
    expected = [
        (
            (offset, result, *[None] * 5)
            if isinstance(result, str)
            else (offset, None, *result)
        )
        for offset, result in enumerate(results)
    ]
    decoded_df = try_decode_messages(make_messages_df(spark, values))
    assert_same_rows(
        decoded_df.select("topic_offset", "reason", *RECORD_COLUMNS), expected
    )


def test_writer_schema_versions_resolve_to_reader_schema(spark):
    level_schema = {
        "type": "record",
        "name": "old.Level",
        "fields": [
            {"name": "quantity", "type": "string"},
            {"name": "note", "type": ["string", "null"]},
            {"name": "price", "type": {"type": "string"}},
        ],
    }
    old_schema = {
        "type": "record",
        "name": "BookEvent",
        "fields": [
            {"name": "latency", "type": ["null", "double"]},
            {"name": "ticker", "type": "string"},
            {"name": "event_time", "type": "int"},
            {"name": "asks", "type": {"type": "array", "items": level_schema}},
            {"name": "bids", "type": {"type": "array", "items": "old.Level"}},
        ],
    }
    overrides = {"symbol": {"aliases": ["ticker"]}, "last_update_id": {"default": -1}}
    reader_schema = EVENT_SCHEMA | {
        "fields": [
            field | overrides.get(field["name"], {}) for field in EVENT_SCHEMA["fields"]
        ]
    }
    level_without_note = (
        encode_avro_string("2") + encode_avro_long(1) + encode_avro_string("1.5")
    )
    level_with_note = (
        encode_avro_string("4")
        + encode_avro_long(0)
        + encode_avro_string("hidden")
        + encode_avro_string("3.5")
    )
    body = (
        encode_avro_string("OLD")
        + encode_avro_long(5)
        + encode_avro_long(2)
        + level_without_note
        + level_with_note
        + b"\0\0"
    )
    latencies = [
        encode_avro_long(0),
        encode_avro_long(1) + struct.pack("<d", 0.5),
        encode_avro_long(2),
    ]
    values = [encode(*BOOK), *[b"\0\0\0\0\7" + latency + body for latency in latencies]]

    decoded_df = decode_messages(
        make_messages_df(spark, values),
        TopicSchemas({7: old_schema, 258: EVENT_SCHEMA}, reader_schema),
    )
    old_book = ("OLD", 5, -1, [], levels("1.5:2 3.5:4"))
    expected = [(0, 258, *BOOK), (1, 7, *old_book), (2, 7, *old_book)]
    assert_same_rows(
        decoded_df.select("topic_offset", "schema_id", *RECORD_COLUMNS), expected
    )
    with pytest.raises(ValueError, match="symbol was not written"):
        decode_messages(make_messages_df(spark, values), TopicSchemas({7: old_schema}))


def test_reads_boolean_float_and_enum_fields_and_rejects_maps(spark):
    phase_enum = {"type": "enum", "name": "Phase", "symbols": ["OPEN", "HALTED"]}
    types = {"full": "boolean", "lag": "float", "before": phase_enum, "after": "Phase"}
    schema = {
        "type": "record",
        "name": "Extras",
        "fields": [{"name": n, "type": type_} for n, type_ in types.items()],
    }
    body = b"\1" + struct.pack("<f", 0.25) + encode_avro_long(0)
    messages = make_messages_df(
        spark, [body + encode_avro_long(1), body + encode_avro_long(2), body[:3]]
    )
    records = messages.select("topic_offset", read_record(col("msg_value"), schema))
    assert_same_rows(
        records, [(0, (True, 0.25, "OPEN", "HALTED")), (1, None), (2, None)]
    )
    with pytest.raises(ValueError, match="unsupported"):
        read_record(
            col("msg_value"),
            schema | {"fields": [{"name": "tags", "type": {"type": "map"}}]},
        )


def test_key_audit_groups_by_decoded_symbol(spark):
    value = encode(*BOOK)
    rows = [
        message(1, value),
        message(2, value, key=None),
        message(1, value, 3, b"Y"),
        message(4, value[:-1]),
    ]
    assert collect_rows(audit_keys(table(spark, "book_messages", rows * 2))) == [
        ("X", 3, 1, 1, 2)
    ]


def test_kafka_records_round_trip_in_order(spark):
    messages = table(
        spark,
        "book_messages",
        [message(offset, bytes([offset]), offset % 2) for offset in (3, 0, 2, 1)],
    )
    records = to_kafka_records(messages.repartition(4))
    assert [row.value for row in records.collect() if row.partition] == [b"\1", b"\3"]
    consumed_records = records.withColumns(
        {"offset": lit(0).cast("bigint"), "timestamp": lit(at(0))}
    )
    assert from_kafka_records(consumed_records).dtypes == messages.dtypes


def test_republishing_appends_only_new_messages(spark, tmp_path):
    rows = [make_book_event(seq, 0, symbol=f"S{seq % 5}") for seq in range(30)]
    for batch in (rows[:20], rows[10:] * 2, []):
        publish_events(table(spark, "book_events", batch), str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("topic_offset"),
        [(seq,) for seq in range(30)],
    )


def test_triage_routes_each_message_once_to_events_or_dead_letters(spark, tmp_path):
    # The malformed messages are synthetic test data.
    values = [encode(*BOOK), None, b"\1" * 9, encode(*BOOK, 259), encode(*BOOK)[:-1]]
    values.append(encode("X", 1, 1, [], [("", "1")]))
    for _ in range(2):
        triage_messages(make_messages_df(spark, values), str(tmp_path))
    reasons = ["too_short", "bad_magic", "unknown_schema", "bad_record", "bad_number"]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/dead_letters").select(
            "reason", "msg_key", "msg_value"
        ),
        [
            (reason, b"X", value)
            for reason, value in zip(reasons, values[1:], strict=True)
        ],
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/events").select(*RECORD_COLUMNS)
    ) == [BOOK]


def test_landing_deduplicates_across_batches_and_retries(spark, tmp_path):
    runner = Runner(f"{tmp_path}/checkpoint")
    for offsets in ([1, 1, 5], [5, 3, 8]):
        stream = append_and_stream(
            table(spark, "book_messages", [message(n, None) for n in offsets]),
            f"{tmp_path}/inbox",
        )
        land_messages(stream, str(tmp_path), runner)
        delete_last_commit(runner, "landing")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/raw").select("topic_offset"),
        [(1,), (3,), (5,), (8,)],
    )


def test_imbalance_job_is_idempotent_on_batch_retry(spark, tmp_path):
    runner = Runner(f"{tmp_path}/checkpoint")
    rows = [
        message(n, encode("X", n * 1000, n, levels("1:2 1:1"), levels("2:1")))
        for n in (1, 4, 7)
    ]
    for batch in (
        [*rows[:2], message(9, b""), message(8, encode("X", 2**62, 1, [], []))],
        rows[2:],
    ):
        run_imbalance_job(
            append_and_stream(
                table(spark, "book_messages", batch), f"{tmp_path}/inbox"
            ),
            str(tmp_path),
            runner,
        )
        for query_name in ("decoding", "windows", "quarantine", "serving", "archiving"):
            delete_last_commit(runner, query_name)
    starts = (1000, 4000)
    assert_same_rows(
        read_csv_lines(spark, f"{tmp_path}/archive"),
        [
            (f"X,{start},{start + 1000},0.487179,2.9000,1.0000", "1970-01-01--00")
            for start in starts
        ],
    )
    assert_same_rows(
        spark.read.text(f"{tmp_path}/log").select("value"),
        [
            (
                f"[X] window={start}~{start + 1000} | imbalance=0.4872 (bids=2.90, asks=1.00)",
            )
            for start in starts
        ],
    )
    assert collect_rows(
        LatestTable(spark, f"{tmp_path}/latest").read().drop("outcome")
    ) == [("X", 4000, 5000, 0.487179, 2.9, 1.0)]
    dead_letters = spark.read.parquet(f"{tmp_path}/dead_letters")
    assert_same_rows(
        dead_letters.select("topic_offset", "reason"),
        [(8, "bad_time"), (9, "too_short")],
    )


def test_job_serves_immediately_and_writes_queryable_archive_on_separate_trigger(
    spark, tmp_path
):
    def append_messages(*hours):
        rows = [
            message(
                hour, encode("X", MIDNIGHT_MS + hour * HOUR_MS, 1, levels("1:1"), [])
            )
            for hour in hours
        ]
        return append_and_stream(
            table(spark, "book_messages", rows).coalesce(1), f"{tmp_path}/inbox"
        )

    existing_lines = table(
        spark, "archive_lines", [(1, "2026-06-02--01/old.csv", "OLD,0,1000,0.5,3,1")]
    )
    restore_hour_folders(existing_lines, f"{tmp_path}/archive")
    runner = Runner(f"{tmp_path}/checkpoint", interval="100 milliseconds")
    queries = run_imbalance_job(
        append_messages(0, 1), str(tmp_path), runner, archive_interval="1000 days"
    )
    try:
        while (
            queries[-1].isActive
            and queries[-1].status["message"] != "Waiting for next trigger"
        ):
            time.sleep(0.1)
        append_messages(2)
        for query in (queries[0], queries[1], queries[3]):
            query.processAllAvailable()
        assert (
            LatestTable(spark, f"{tmp_path}/latest").read().first().window_start
            == MIDNIGHT_MS + HOUR_MS
        )
        assert register_history_table(spark, f"{tmp_path}/archive").count() == 2
    finally:
        for query in queries:
            query.stop()

    # These deliberately corrupt files must be skipped: one is uncommitted, and the other is in a pruned partition.
    (tmp_path / "windows" / "day=2026-06-02" / "part-half-written.parquet").write_text(
        "broken"
    )
    run_imbalance_job(append_messages(), str(tmp_path), Runner(runner.checkpoint))
    (tmp_path / "archive" / "dt_hour=2026-06-02--00" / "broken.gz").write_text("broken")
    register_history_table(spark, f"{tmp_path}/archive")
    hour_df = spark.sql(
        "SELECT symbol, window_start, imbalance FROM imbalance WHERE dt_hour = '2026-06-02--01'"
    )
    assert_same_rows(hour_df, [("OLD", 0, 0.5), ("X", MIDNIGHT_MS + HOUR_MS, 1.0)])
