"""DuckDB SQL for the queries in ``feed``."""

from tiltbook.plans.inputs_sql import (
    METRIC_CTES,
    HAS_DECIMAL_LEVELS,
    REBUILT_BOOKS_CTES,
    SESSIONS_CTES,
    STORED_MEASURES,
    WINDOW_COLUMNS,
    hour_label,
    query,
)
from tiltbook.plans.topic_sql import MESSAGE_HEX


def _json_bigint(key: str) -> str:
    return f"if(json_type(body, '$.{key}') IN ('BIGINT', 'UBIGINT'), try_cast(body ->> '$.{key}' AS BIGINT), NULL)"


def _json_levels(key: str) -> str:
    is_pair = "json_array_length(p) = 2 AND json_type(p, '$[0]') = 'VARCHAR' AND json_type(p, '$[1]') = 'VARCHAR'"
    level = f"if({is_pair}, {{'price': p ->> '$[0]', 'quantity': p ->> '$[1]'}}, NULL)"
    return f"if(json_type(body, '$.{key}') = 'ARRAY', [{level} FOR p IN json_extract(body, '$.{key}[*]')], NULL)"


_FEED_CTES = f"""
frames AS (
    SELECT *, if(json_valid(payload), payload, NULL) AS body FROM (SELECT DISTINCT * FROM feed_capture)
), all_diffs AS (
    SELECT arrival_seq, received_at, symbol, session_id, {_json_bigint("E")} AS event_time, {_json_bigint("U")} AS first_update_id,
        {_json_bigint("u")} AS final_update_id, {_json_levels("b")} AS bids, {_json_levels("a")} AS asks
    FROM frames WHERE kind = 'diff'
), all_snapshots AS (
    SELECT arrival_seq, received_at, symbol, session_id, {_json_bigint("lastUpdateId")} AS last_update_id,
        {_json_levels("bids")} AS bids, {_json_levels("asks")} AS asks
    FROM frames WHERE kind = 'snapshot'
), {SESSIONS_CTES}"""

READ_DEPTH_DIFFS = query(_FEED_CTES, "SELECT * EXCLUDE (received_at, step) FROM diffs")

READ_DEPTH_SNAPSHOTS = query(
    _FEED_CTES,
    "SELECT symbol, session_id, arrival_seq, last_update_id, bids, asks FROM snapshots",
)

FEED_DEAD_LETTERS = query(
    _FEED_CTES,
    f"""accepted AS (
        SELECT arrival_seq FROM diffs
        UNION ALL
        SELECT arrival_seq FROM all_snapshots WHERE last_update_id IS NOT NULL AND {HAS_DECIMAL_LEVELS}
    )""",
    """SELECT arrival_seq, symbol, session_id, kind, payload,
        CASE WHEN kind NOT IN ('diff', 'snapshot') THEN 'unknown_kind'
             WHEN coalesce(trim(payload), '') = '' THEN 'empty'
             WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
             WHEN NOT list_has_all(json_keys(body),
                 if(kind = 'diff', ['E', 'U', 'u', 'b', 'a'], ['lastUpdateId', 'bids', 'asks'])) THEN 'missing_key'
             ELSE 'bad_value' END AS reason
    FROM frames ANTI JOIN accepted USING (arrival_seq)""",
)

FEED_TO_TOPIC = query(
    _FEED_CTES,
    REBUILT_BOOKS_CTES,
    f"SELECT arrival_seq, session_id, symbol AS msg_key, {MESSAGE_HEX} AS value_hex FROM published",
)

FEED_TO_IMBALANCE = query(
    _FEED_CTES,
    REBUILT_BOOKS_CTES,
    METRIC_CTES,
    f"SELECT {WINDOW_COLUMNS}, {hour_label('window_start')} AS dt_hour FROM winners",
)

STREAM_FEED_TO_TOPIC = query(_FEED_CTES, REBUILT_BOOKS_CTES, "SELECT * FROM published")

STREAM_SEQUENCE_GAPS = query(
    _FEED_CTES,
    """SELECT symbol, session_id, arrival_seq, id_before + 1 AS expected_id, first_update_id AS received_id
    FROM walked WHERE status = 'gap'""",
)

STREAM_FEED_TO_LATEST = query(
    _FEED_CTES,
    REBUILT_BOOKS_CTES,
    METRIC_CTES,
    f"""SELECT symbol, window_start, window_end, {STORED_MEASURES} FROM closed
    QUALIFY window_end = max(window_end) OVER (PARTITION BY symbol)""",
)
