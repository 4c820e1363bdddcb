"""DuckDB SQL for the queries in ``metric``."""

from tiltbook.plans.inputs_sql import (
    EVENTS_CTES,
    LATEST_WINDOW_CTE,
    WINDOW_COLUMNS,
    floor_to,
    format_decimal,
    query,
    imbalance_ratio,
    weighted_depth,
)

_LATENESS_CTE = """
seen AS (
    SELECT *, coalesce(seen_time >= window_end + 2000, false) AS is_late
    FROM (SELECT *, max(event_time) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    AS seen_time
          FROM valid)
)"""

WINDOWED_IMBALANCE = query(EVENTS_CTES, f"SELECT {WINDOW_COLUMNS} FROM winners")

TYPE_BOOK_EVENTS = query(
    EVENTS_CTES,
    "SELECT arrival_seq, symbol, event_time, last_update_id, b AS bids, a AS asks FROM valid",
)

BEST_QUOTES = query(
    EVENTS_CTES,
    """SELECT arrival_seq, symbol, event_time, last_update_id, bids[1].price AS best_bid, asks[1].price AS best_ask
    FROM valid""",
)

EVENT_IMBALANCE = query(
    EVENTS_CTES,
    "SELECT arrival_seq, symbol, event_time, imbalance, weighted_bids, weighted_asks FROM valid",
)

LATEST_BOOK_PER_WINDOW = query(
    EVENTS_CTES,
    "SELECT symbol, window_start, window_end, arrival_seq, event_time, last_update_id, bids, asks FROM winners",
)

LATEST_PER_SYMBOL = query(EVENTS_CTES, LATEST_WINDOW_CTE, "SELECT * FROM newest")

CONSOLE_LINES = query(
    EVENTS_CTES,
    f"""SELECT symbol, window_start,
        printf('[%s] window=%d~%d | imbalance=%s (bids=%s, asks=%s)', symbol, window_start, window_end,
               {format_decimal("imbalance", 4)}, {format_decimal("weighted_bids", 2)}, {format_decimal("weighted_asks", 2)}) AS line_text
    FROM winners""",
)

IMBALANCE_PARAMETER_SWEEP = query(
    EVENTS_CTES,
    f"""by_width AS (
        SELECT width_ms, symbol, {floor_to("event_time", "width_ms")} AS period_start, b, a
        FROM (SELECT *, unnest([1000, 5000, 60000]) AS width_ms FROM valid)
        QUALIFY row_number() OVER (
            PARTITION BY width_ms, symbol, period_start ORDER BY last_update_id DESC, arrival_seq) = 1
    ), sums AS (
        SELECT *, {weighted_depth("b", "depth")} AS bid_sum, {weighted_depth("a", "depth")} AS ask_sum
        FROM (SELECT *, unnest([1, 5, 10, 20]) AS depth FROM by_width)
    )""",
    f"""SELECT width_ms, depth, symbol, period_start AS window_start, {imbalance_ratio("bid_sum", "ask_sum")} AS imbalance
    FROM sums""",
)

BOOK_QUALITY_REPORT = query(
    EVENTS_CTES,
    """SELECT coalesce(symbol, '') AS symbol, count(*) AS event_count, count(*) FILTER (NOT is_valid) AS invalid,
        count(*) FILTER (is_valid AND (len(b) = 0 OR len(a) = 0)) AS empty_side,
        count(*) FILTER (is_valid AND len([l FOR l IN b || a
            IF l.price < 0 OR l.quantity < 0 OR NOT isfinite(l.price) OR NOT isfinite(l.quantity)]) > 0) AS odd_numbers,
        count(*) FILTER (is_valid AND isfinite(b[1].price) AND isfinite(a[1].price) AND b[1].price >= a[1].price)
            AS crossed,
        count(*) FILTER (is_valid AND last_update_id = previous_id) AS id_repeats,
        count(*) FILTER (is_valid AND last_update_id < previous_id) AS id_rewinds
    FROM (SELECT *, lag(last_update_id) OVER (PARTITION BY symbol, is_valid ORDER BY arrival_seq) AS previous_id
          FROM typed)
    GROUP BY 1""",
)

LATE_EVENTS = query(
    EVENTS_CTES,
    _LATENESS_CTE,
    """SELECT arrival_seq, symbol, event_time, window_end, seen_time, seen_time - window_end - 2000 AS late_by_ms
    FROM seen WHERE is_late""",
)

LIVE_VERSUS_BACKFILL = query(
    EVENTS_CTES,
    _LATENESS_CTE,
    """live AS (
        SELECT * FROM seen WHERE NOT is_late
        QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY last_update_id DESC, arrival_seq) = 1
    )""",
    """SELECT symbol, window_start, w.imbalance AS backfill_imbalance, live.imbalance AS live_imbalance,
        CASE WHEN live.arrival_seq IS NULL THEN 'lost'
             WHEN live.arrival_seq <> w.arrival_seq THEN 'changed' ELSE 'same' END AS verdict
    FROM winners w LEFT JOIN live USING (symbol, window_start)""",
)

DISORDER_TOLERANCE_SWEEP = query(
    EVENTS_CTES,
    _LATENESS_CTE,
    """tried AS (
        SELECT *, coalesce(seen_time >= window_end + disorder_ms, false) AS is_dropped
        FROM (SELECT *, unnest([0, 500, 1000, 2000, 5000, 10000, 60000]) AS disorder_ms FROM seen)
    ), outcomes AS (
        SELECT disorder_ms, count(*) AS books, count(*) FILTER (is_dropped) AS dropped,
            first(arrival_seq ORDER BY last_update_id DESC, arrival_seq) AS backfill,
            first(arrival_seq ORDER BY last_update_id DESC, arrival_seq) FILTER (NOT is_dropped) AS live
        FROM tried GROUP BY disorder_ms, symbol, window_start
    )""",
    """SELECT disorder_ms, sum(books)::BIGINT AS events, sum(dropped)::BIGINT AS late_events, count(*) AS windows,
        count(*) FILTER (live IS NULL) AS lost_windows, count(*) FILTER (live <> backfill) AS changed_windows
    FROM outcomes GROUP BY 1""",
)
