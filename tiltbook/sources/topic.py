"""Book events as topic messages. The key is the symbol; the value is a zero magic byte, schema id and Avro record."""

import json
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    count_distinct,
    count_if,
    exists,
    isnull,
    length,
    lit,
    lower,
    pmod,
    substr,
    substring,
    try_subtract,
    when,
)

from tiltbook.functions.avro import read_record, resolve_record, write_record
from tiltbook.operators.events import EVENT_FIELDS, with_numeric_arrays
from tiltbook.schemas import MESSAGE_POSITION_COLUMNS

# The Avro schema of a book event, its schema registry id, and the topic's partition count.
_LEVEL_SCHEMA = {
    "type": "record",
    "name": "Level",
    "fields": [
        {"name": "price", "type": "string"},
        {"name": "quantity", "type": "string"},
    ],
}
EVENT_SCHEMA = {
    "type": "record",
    "name": "BookEvent",
    "fields": [
        {"name": "symbol", "type": "string"},
        {"name": "event_time", "type": "long"},
        {"name": "last_update_id", "type": "long"},
        {"name": "bids", "type": {"type": "array", "items": _LEVEL_SCHEMA}},
        {"name": "asks", "type": {"type": "array", "items": "Level"}},
    ],
}
SCHEMA_ID = 258
PARTITIONS = 12

RECORD_COLUMNS = (*EVENT_FIELDS, "bids", "asks")
_HEADER_BYTES = 5
_MAX_VERSIONS = 200


@dataclass(frozen=True)
class TopicSchemas:
    """Avro writer schemas by schema id, and the reader schema they are resolved to."""

    writers: Mapping[int, dict] = field(
        default_factory=lambda: {SCHEMA_ID: EVENT_SCHEMA}
    )
    reader: dict = field(default_factory=lambda: EVENT_SCHEMA)


CURRENT_SCHEMAS = TopicSchemas()


def registered_schemas(registry: DataFrame) -> TopicSchemas:
    """Load the versions compatible with ``EVENT_SCHEMA`` from a table of ``schema_id`` and ``schema_text``.

    Messages of any other version are treated as having an unknown schema. Avro ``bytes`` fields are read as
    strings, so they must contain valid text.
    """

    def replace_bytes_with_string(node: dict) -> dict:
        avro_type = node.get("type")
        if isinstance(avro_type, list):
            return node | {
                "type": [
                    "string" if branch == "bytes" else branch for branch in avro_type
                ]
            }
        return node | {"type": "string"} if avro_type == "bytes" else node

    versions = (
        registry.select("schema_id", "schema_text").limit(_MAX_VERSIONS + 1).collect()
    )
    if len(versions) > _MAX_VERSIONS:
        raise ValueError(
            f"one pass decodes at most {_MAX_VERSIONS} versions; pass only those of this topic"
        )
    writer_schemas = {SCHEMA_ID: EVENT_SCHEMA}
    for schema_id, schema_text in versions:
        with suppress(ValueError, KeyError, TypeError):
            writer_schema = json.loads(
                schema_text, object_hook=replace_bytes_with_string
            )
            resolve_record(col("record"), writer_schema, EVENT_SCHEMA)
            writer_schemas[schema_id] = writer_schema
    return TopicSchemas(writer_schemas)


def encode_message_value(
    schema_id: int = SCHEMA_ID, schema: dict = EVENT_SCHEMA
) -> Column:
    """Serialize the row's event to message bytes, or null if it contains a null, which the schema does not allow."""
    return concat(lit(b"\0" + schema_id.to_bytes(4, "big")), write_record(schema))


def printable_message_columns() -> list[Column]:
    """Return the message key as a string and the value as lowercase hex in ``value_hex``."""
    return [
        col("msg_key").cast("string").alias("msg_key"),
        lower(F.hex("msg_value")).alias("value_hex"),
    ]


def encode_events(
    events: DataFrame, schema_id: int = SCHEMA_ID, num_partitions: int = PARTITIONS
) -> DataFrame:
    """Replace the record columns with a message key, value, partition and offset. Events with nulls are dropped.

    Messages are hash-partitioned by symbol, with ``arrival_seq`` as the offset. This preserves per-symbol
    order without a sort and keeps positions deterministic across retries.
    """
    message_columns = {
        "topic_partition": pmod(F.hash("symbol"), lit(num_partitions)),
        "topic_offset": col("arrival_seq"),
        "msg_key": col("symbol").cast("binary"),
        "msg_value": encode_message_value(schema_id),
    }
    return (
        events.withColumns(message_columns)
        .filter(col("msg_value").isNotNull())
        .drop(*RECORD_COLUMNS)
    )


def try_decode_messages(
    messages: DataFrame, schemas: TopicSchemas = CURRENT_SCHEMAS
) -> DataFrame:
    """Add ``schema_id`` and the decoded record columns to each message, setting ``reason`` if decoding fails."""
    value = col("msg_value")
    schema_id_hex = F.hex(substring(value, 2, _HEADER_BYTES - 1))
    header_error = (
        when(value.isNull() | (length(value) < _HEADER_BYTES), "too_short")
        .when(substring(value, 1, 1) != lit(b"\0"), "bad_magic")
        .when(~col("schema_id").isin(list(schemas.writers)), "unknown_schema")
    )
    with_header = messages.withColumn(
        "schema_id", conv(schema_id_hex, 16, 10).try_cast("bigint")
    )
    with_header = with_header.withColumn("reason", header_error)

    # Decode each message with its own writer schema, in a single pass over the topic.
    payload = substr(value, lit(_HEADER_BYTES + 1))
    writer_records, resolved_records = {}, []
    for schema_id, writer_schema in schemas.writers.items():
        name, matches_schema = f"_written_{schema_id}", col("reason").isNull() & (
            col("schema_id") == schema_id
        )
        writer_records[name] = read_record(when(matches_schema, payload), writer_schema)
        resolved_records.append(
            resolve_record(col(name), writer_schema, schemas.reader)
        )
    decoded = with_header.withColumns(writer_records).withColumn(
        "_record", coalesce(*resolved_records)
    )
    decode_failed = reduce(and_, map(isnull, writer_records))
    reason = coalesce("reason", when(decode_failed, "bad_record")).alias("reason")
    return decoded.select(
        *messages.columns,
        "schema_id",
        reason,
        *[f"_record.{name}" for name in RECORD_COLUMNS],
    )


def decode_messages(
    messages: DataFrame, schemas: TopicSchemas = CURRENT_SCHEMAS
) -> DataFrame:
    """Replace each message's key and value with its decoded record, dropping messages that fail to decode."""
    decoded = try_decode_messages(messages, schemas).filter(col("reason").isNull())
    return decoded.drop("msg_key", "msg_value", "reason")


def filter_complete_events(decoded: DataFrame) -> DataFrame:
    """Drop decoded events with nulls, including nested ones. Only schemas with optional fields can produce them."""
    null_checks = [
        ~exists(col(side)[name], isnull)
        for side in ("bids", "asks")
        for name in ("price", "quantity")
    ]
    return decoded.dropna(subset=RECORD_COLUMNS).filter(reduce(and_, null_checks))


def validate_messages(
    messages: DataFrame, schemas: TopicSchemas = CURRENT_SCHEMAS
) -> DataFrame:
    """Decode every message and parse its numeric values. ``reason`` is null if and only if the event is valid."""
    reason = coalesce("reason", when(~col("is_valid"), "bad_number"))
    return (
        with_numeric_arrays(try_decode_messages(messages, schemas))
        .withColumn("reason", reason)
        .drop("is_valid")
    )


def describe_partitions(messages: DataFrame) -> DataFrame:
    """Summarize offset range, message count, missing offsets and size per partition. Expects deduplicated messages."""
    first_offset = F.min("topic_offset")
    last_offset = F.max("topic_offset")
    message_count = count("*")
    return messages.groupBy("topic_partition").agg(
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        message_count.alias("messages"),
        (try_subtract(last_offset, first_offset) - (message_count - 1)).alias(
            "missing_offsets"
        ),
        F.sum(coalesce(length("msg_value"), lit(0))).alias("value_bytes"),
    )


def audit_keys(
    messages: DataFrame, schemas: TopicSchemas = CURRENT_SCHEMAS
) -> DataFrame:
    """Count distinct messages, missing keys, mismatched keys and partitions for each decoded symbol.

    Ordering is only guaranteed within a partition, so a symbol that spans several may be read out of order.
    """
    decoded = try_decode_messages(messages, schemas).filter(col("reason").isNull())
    is_key_mismatch = (col("msg_key") != col("symbol").cast("binary")).alias("is_wrong")
    key_checks = decoded.select(
        *MESSAGE_POSITION_COLUMNS, "symbol", is_key_mismatch
    ).distinct()
    return key_checks.groupBy("symbol").agg(
        count("*").alias("messages"),
        count_if(col("is_wrong").isNull()).alias("missing_keys"),
        count_if("is_wrong").alias("wrong_keys"),
        count_distinct("topic_partition").alias("partitions"),
    )


def stream_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream messages from a Kafka topic, starting at the earliest offsets. Requires Spark's Kafka connector."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish a batch of messages with ``acks=all``. Requires Spark's Kafka connector."""
    options = {
        "kafka.bootstrap.servers": servers,
        "kafka.enable.idempotence": "true",
        "kafka.acks": "all",
    }
    to_kafka_records(messages).write.format("kafka").options(
        topic=topic, **options
    ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to this library's column names."""
    return records.select(
        col("offset").alias("topic_offset"),
        col("partition").alias("topic_partition"),
        col("timestamp").alias("received_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink rows. Order is only preserved per producer, so one task writes each partition."""
    sorted_messages = messages.repartition("topic_partition").sortWithinPartitions(
        *MESSAGE_POSITION_COLUMNS
    )
    return sorted_messages.select(
        col("topic_partition").alias("partition"),
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
    )
