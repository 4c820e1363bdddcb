"""Batch and streaming queries that write to or read from the binary message topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tiltbook.execution import new_work_dir
from tiltbook.functions.clock import is_before
from tiltbook.jobs.topic import (
    DEAD_LETTERS_SCHEMA,
    publish_events,
    replay_into_history,
    triage_messages,
)
from tiltbook.plans import inputs
from tiltbook.schemas import BOOK_MESSAGES, MESSAGE_POSITION_COLUMNS, WINDOWS
from tiltbook.sources.archive import read_csv_archive
from tiltbook.sources.history import read_hourly_table, write_hourly_table
from tiltbook.sources.latest import LatestTable
from tiltbook.sources.tables import (
    append_and_stream,
    read_table,
    read_or_empty,
    stream_table,
)
from tiltbook.sources.topic import (
    RECORD_COLUMNS,
    audit_keys,
    filter_complete_events,
    decode_messages,
    describe_partitions,
    encode_events,
    printable_message_columns,
    registered_schemas,
)
from tiltbook.streaming.runner import Runner
from tiltbook.streaming.topic import (
    land_messages,
    aggregate_message_windows,
    run_imbalance_job,
)


def encode_book_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each book event that conforms to the schema as a message key and value."""
    return (
        encode_events(inputs.events(spark, data_dir))
        .distinct()
        .select("arrival_seq", *printable_message_columns())
    )


def write_book_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the book events and return the resulting topic table."""
    path = new_work_dir(spark, "topic")
    publish_events(inputs.events(spark, data_dir), path)
    messages = read_or_empty(spark, path, f"arrival_seq bigint, {BOOK_MESSAGES}")
    return messages.select(
        "arrival_seq", *printable_message_columns(), *MESSAGE_POSITION_COLUMNS
    )


def decode_book_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages into book events, skipping any that cannot be decoded."""
    messages = (
        read_table(spark, data_dir, "book_messages")
        .select(*MESSAGE_POSITION_COLUMNS, "msg_value")
        .distinct()
    )
    return decode_messages(messages).select(*MESSAGE_POSITION_COLUMNS, *RECORD_COLUMNS)


def decode_versioned_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message whose registered writer schema resolves to the current book event schema."""
    messages = (
        read_table(spark, data_dir, "versioned_messages")
        .select(*MESSAGE_POSITION_COLUMNS, "msg_value")
        .distinct()
    )
    decoded = decode_messages(
        messages, registered_schemas(read_table(spark, data_dir, "writer_schemas"))
    )
    return filter_complete_events(decoded).select(
        *MESSAGE_POSITION_COLUMNS, "schema_id", *RECORD_COLUMNS
    )


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined messages with their rejection reason and payload."""
    output_dir = new_work_dir(spark, "triage")
    triage_messages(read_table(spark, data_dir, "book_messages"), output_dir)
    rejected = read_or_empty(spark, f"{output_dir}/dead_letters", DEAD_LETTERS_SCHEMA)
    return rejected.select(
        *MESSAGE_POSITION_COLUMNS, "reason", *printable_message_columns()
    ).drop("msg_key")


def topic_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or incorrect message keys by symbol, since they can break per-symbol ordering."""
    return audit_keys(read_table(spark, data_dir, "book_messages"))


def replay_topic_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full topic, upsert its windows into the archived history and return the result."""
    path = new_work_dir(spark, "replayed-history")
    write_hourly_table(
        inputs.load_history(spark, data_dir).withColumn("origin", lit("kept")), path
    )
    replay_into_history(read_table(spark, data_dir, "book_messages"), path)
    return read_hourly_table(spark, path, "origin string")


def read_book_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a raw table and return statistics for each topic partition."""
    output_dir = new_work_dir(spark, "landing")
    land_messages(
        stream_table(spark, data_dir, "book_messages"),
        output_dir,
        Runner(f"{output_dir}/checkpoint"),
    )
    return describe_partitions(read_or_empty(spark, f"{output_dir}/raw", BOOK_MESSAGES))


def topic_to_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main streaming job and return its archive, flagging rows that are in the latest-value table."""
    output_dir = new_work_dir(spark, "imbalance-job")
    run_imbalance_job(
        stream_table(spark, data_dir, "book_messages"),
        output_dir,
        Runner(f"{output_dir}/checkpoint"),
    )
    latest = LatestTable(spark, f"{output_dir}/latest").read()
    latest_flags = latest.select("symbol", "window_start", lit(True).alias("is_latest"))
    archived = read_csv_archive(spark, f"{output_dir}/archive")
    return archived.join(latest_flags, ["symbol", "window_start"], "left").fillna(
        {"is_latest": False}
    )


def resume_imbalance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a streaming job at the cutoff, resume it and return each window with the run that emitted it."""
    output_dir = new_work_dir(spark, "resumed-job")
    messages = read_table(spark, data_dir, "book_messages")
    before_cutoff = is_before("received_at", inputs.CUTOFF)
    for run_number, batch in enumerate(
        [messages.filter(before_cutoff), messages.filter(~before_cutoff)], start=1
    ):
        windows = aggregate_message_windows(
            append_and_stream(batch, f"{output_dir}/inbox")
        ).withColumn("run_number", lit(run_number))
        Runner(f"{output_dir}/checkpoint").to_table(
            windows, "windows", f"{output_dir}/windows"
        )
    return read_or_empty(spark, f"{output_dir}/windows", f"{WINDOWS}, run_number int")
