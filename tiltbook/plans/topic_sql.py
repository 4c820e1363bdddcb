"""DuckDB SQL equivalents of the ``topic`` queries that do not require decoding."""

from tiltbook.plans.inputs_sql import RECORDED_EVENTS_CTE, query


def _long_hex(value: str) -> str:
    zigzag = f"if({value} < 0, -2 * ({value})::HUGEINT - 1, 2 * ({value})::HUGEINT)"
    byte = f"printf('%02x', ((({zigzag} >> s) & 127) + if({zigzag} >> s > 127, 128, 0))::INT)"
    return f"array_to_string([{byte} FOR s IN range(0, 64, 7) IF s = 0 OR {zigzag} >> s > 0], '')"


def _text_hex(text: str) -> str:
    return f"{_long_hex(f'strlen({text})')} || lower(hex({text}))"


def _side_hex(side: str) -> str:
    items = f"array_to_string([{_text_hex('l.price')} || {_text_hex('l.quantity')} FOR l IN {side}], '')"
    return f"if(len({side}) = 0, '', {_long_hex(f'len({side})')} || {items}) || '00'"


# The row's order book, serialized as a hex-encoded message with schema ID 258.
MESSAGE_HEX = f"""'0000000102' || {_text_hex("symbol")} || {_long_hex("event_time")} || {_long_hex("last_update_id")}
    || {_side_hex("bids")} || {_side_hex("asks")}"""

ENCODE_BOOK_EVENTS = query(
    RECORDED_EVENTS_CTE,
    f"""SELECT arrival_seq, symbol AS msg_key, {MESSAGE_HEX} AS value_hex FROM published
    WHERE COLUMNS(*) IS NOT NULL AND len([l FOR l IN bids || asks IF l.price IS NULL OR l.quantity IS NULL]) = 0""",
)

READ_BOOK_TOPIC = """
SELECT topic_partition, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset, count(*) AS messages,
    last_offset - first_offset + 1 - messages AS missing_offsets,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (SELECT DISTINCT * FROM book_messages) GROUP BY 1"""
