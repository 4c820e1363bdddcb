"""DuckDB SQL for the queries in ``serving``."""

from tiltbook.plans.inputs_sql import (
    EVENTS_CTES,
    HISTORY_CTES,
    LATEST_WINDOW_CTE,
    STORED_LATEST_CTE,
    STORED_MEASURES,
    format_decimal,
    query,
    round_half_up,
)

SERVE_LOOKUPS = query(
    STORED_LATEST_CTE,
    """SELECT request_id, stored.*, if(stored.symbol IS NULL, 'No data for ' || r.symbol, NULL) AS error
    FROM (SELECT DISTINCT * FROM lookup_requests) r LEFT JOIN stored ON stored.symbol = upper(r.symbol)
    WHERE r.symbol IS NOT NULL""",
)

LOOKUPS_AS_OF = query(
    HISTORY_CTES,
    """asked AS (
        SELECT DISTINCT request_id, upper(symbol) AS symbol, epoch_us(requested_at) // 1000 AS asked_at
        FROM lookup_requests
    )""",
    """SELECT request_id, h.symbol, window_end, imbalance, asked_at - window_end AS age_ms
    FROM asked ASOF LEFT JOIN history h ON asked.symbol = h.symbol AND asked_at >= window_end""",
)

SERVE_FEED_FRAMES = query(
    HISTORY_CTES,
    """polls AS (
        SELECT subscription_id, upper(symbol) AS symbol,
            unnest(range(epoch_us(opened_at) // 1000, epoch_us(closed_at) // 1000, 1000)) AS poll_time
        FROM feed_subscriptions
    )""",
    """SELECT subscription_id, poll_time, h.symbol, window_end, imbalance, weighted_bids, weighted_asks
    FROM polls ASOF JOIN history h ON polls.symbol = h.symbol AND poll_time >= window_end""",
)

DASHBOARD_GAUGES = query(
    STORED_LATEST_CTE,
    f"""SELECT symbol, imbalance, {round_half_up("((imbalance + 1) / 2 * 100)", 1)} AS gauge_pct,
        coalesce(imbalance > 0 AND NOT isnan(imbalance), false) AS bid_heavy,
        strftime(make_timestamp(window_end * 1000), '%H:%M:%S') AS last_update
    FROM stored""",
)

LATEST_KEY_VALUES = query(
    EVENTS_CTES,
    "last_windows AS (SELECT * FROM winners QUALIFY window_end = max(window_end) OVER (PARTITION BY symbol))",
    f"""SELECT 'imbalance:' || symbol AS store_key, '' AS field_name, {format_decimal("imbalance", 6)} AS field_text
    FROM last_windows
    UNION ALL
    SELECT 'imbalance:detail:' || symbol,
        unnest(['imbalance', 'weighted_bids', 'weighted_asks', 'window_start', 'window_end']),
        unnest([{format_decimal("imbalance", 6)}, {format_decimal("weighted_bids", 4)}, {format_decimal("weighted_asks", 4)},
                window_start::VARCHAR, window_end::VARCHAR])
    FROM last_windows""",
)

UPSERT_LATEST = query(
    EVENTS_CTES,
    LATEST_WINDOW_CTE,
    STORED_LATEST_CTE,
    """written AS (
        SELECT n.*, if(s.symbol IS NULL, 'inserted', 'replaced') AS outcome
        FROM newest n LEFT JOIN stored s ON s.symbol = n.symbol
        WHERE s.window_end IS NULL OR n.window_end >= s.window_end
    )""",
    "SELECT * FROM written UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN written USING (symbol)",
)

EXPIRE_LATEST = query(
    STORED_LATEST_CTE,
    "SELECT *, max(window_end) OVER () - window_end AS age_ms FROM stored QUALIFY age_ms < 60000",
)

LATEST_VERSUS_HISTORY = query(
    STORED_LATEST_CTE,
    HISTORY_CTES,
    f"""archived AS (
        SELECT symbol, window_end, {STORED_MEASURES} FROM history
        QUALIFY window_end = max(window_end) OVER (PARTITION BY symbol)
    )""",
    """SELECT symbol, s.window_end AS served_end, a.window_end AS archived_end,
        CASE WHEN s.symbol IS NULL THEN 'not_served' WHEN a.symbol IS NULL THEN 'not_archived'
             WHEN served_end < archived_end THEN 'store_behind' WHEN served_end > archived_end THEN 'archive_behind'
             WHEN served_end = archived_end AND s.imbalance = a.imbalance AND s.weighted_bids = a.weighted_bids
              AND s.weighted_asks = a.weighted_asks THEN 'agree'
             ELSE 'differ' END AS verdict
    FROM stored s FULL JOIN archived a USING (symbol)""",
)
