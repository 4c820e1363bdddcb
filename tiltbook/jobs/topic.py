"""Batch jobs that publish to the topic or read it from the earliest offset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, forall, when

from tiltbook.execution import cached
from tiltbook.functions.formats import round_stored_measures
from tiltbook.functions.numbers import is_finite
from tiltbook.operators.imbalance import windowed_imbalance
from tiltbook.schemas import BOOK_MESSAGES, MEASURE_COLUMNS, MESSAGE_POSITION_COLUMNS
from tiltbook.sources.history import upsert_hourly_table
from tiltbook.sources.sinks import append_new_rows
from tiltbook.sources.topic import (
    CURRENT_SCHEMAS,
    RECORD_COLUMNS,
    SCHEMA_ID,
    TopicSchemas,
    decode_messages,
    encode_events,
    validate_messages,
)

DEAD_LETTERS_SCHEMA = f"{BOOK_MESSAGES}, reason string"


def publish_events(events: DataFrame, path: str, schema_id: int = SCHEMA_ID) -> None:
    """Encode the events that conform to the schema, deduplicate them and append them to a topic table."""
    append_new_rows(
        encode_events(events, schema_id).distinct(),
        path,
        MESSAGE_POSITION_COLUMNS,
        "topic_partition",
    )


def triage_messages(
    messages: DataFrame, output: str, schemas: TopicSchemas = CURRENT_SCHEMAS
) -> None:
    """Route each message to ``events`` if it is valid, or otherwise to ``dead_letters`` with a rejection reason."""
    is_rejected = col("reason").isNotNull()
    envelope_cols = [*MESSAGE_POSITION_COLUMNS, "received_at"]
    validated = validate_messages(messages.distinct(), schemas).select(
        *envelope_cols,
        "msg_key",
        when(is_rejected, col("msg_value")).alias("msg_value"),
        "reason",
        *RECORD_COLUMNS,
    )
    with cached(validated):
        dead_letters = (
            validated.filter(is_rejected).drop(*RECORD_COLUMNS).hint("rebalance")
        )
        append_new_rows(
            dead_letters, f"{output}/dead_letters", MESSAGE_POSITION_COLUMNS
        )
        events = validated.filter(~is_rejected).select(*envelope_cols, *RECORD_COLUMNS)
        append_new_rows(
            events, f"{output}/events", MESSAGE_POSITION_COLUMNS, "topic_partition"
        )


def replay_into_history(
    messages: DataFrame, path: str, schemas: TopicSchemas = CURRENT_SCHEMAS
) -> None:
    """Recompute the topic's windows, then round and upsert those with finite measures into an hourly history table."""
    windows = windowed_imbalance(
        decode_messages(messages, schemas), MESSAGE_POSITION_COLUMNS
    )
    finite_windows = windows.filter(forall(array(*MEASURE_COLUMNS), is_finite))
    upsert_hourly_table(finite_windows.withColumns(round_stored_measures()), path)
