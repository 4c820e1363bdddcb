"""DuckDB SQL for the queries in ``books``."""

from tiltbook.plans.inputs_sql import (
    BEST_PRICE_ORDER,
    CUTOFF,
    DEPTH_CTES,
    REBUILT_BOOKS_CTES,
    floor_to,
    query,
    collect_side_levels,
)

_OF_LEVEL = "(PARTITION BY symbol, session_id, side, price ORDER BY step)"
_RANKED = f"""
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, session_id, side ORDER BY {BEST_PRICE_ORDER})::INT AS level_rank
    FROM last_levels QUALIFY level_rank <= 20
)"""
_BOOK_IDS = "book_ids AS (SELECT symbol, session_id, max(update_id) AS book_id FROM messages GROUP BY ALL)"

DIFF_SUMMARY = query(
    DEPTH_CTES,
    """SELECT arrival_seq, symbol, event_time, len(bids)::INT AS bid_changes, len(asks)::INT AS ask_changes,
        bids[1].price AS first_bid_price, bids[1].quantity AS first_bid_quantity
    FROM diffs""",
)

SNAPSHOT_SUMMARY = query(
    DEPTH_CTES,
    """SELECT session_id, symbol, last_update_id, list_unique([l.price FOR l IN bids])::INT AS bid_levels,
        list_unique([l.price FOR l IN asks])::INT AS ask_levels
    FROM snapshots""",
)

SNAPSHOT_LEVELS = query(
    DEPTH_CTES,
    "SELECT symbol, session_id, side, price, quantity FROM writes WHERE step = 0",
)

ALIGN_DIFFS = query(
    DEPTH_CTES,
    """SELECT d.arrival_seq, symbol, session_id, first_update_id, final_update_id, last_update_id AS snapshot_id,
        final_update_id <= last_update_id AS covered
    FROM diffs d JOIN snapshots USING (symbol, session_id)""",
)

CLASSIFY_DIFFS = query(
    DEPTH_CTES,
    """SELECT r.arrival_seq, r.symbol, r.session_id,
        CASE WHEN d.step IS NULL THEN 'malformed' WHEN s.session_id IS NULL THEN 'no_snapshot'
             ELSE coalesce(w.status, 'after_gap') END AS status,
        w.id_before, coalesce(w.publishes, false) AS publishes
    FROM depth_diffs r
    LEFT JOIN diffs d ON d.arrival_seq = r.arrival_seq
    LEFT JOIN walked w ON w.arrival_seq = r.arrival_seq
    LEFT JOIN snapshots s ON s.symbol = r.symbol AND s.session_id = r.session_id""",
)

PUBLISHABLE_DIFFS = query(
    DEPTH_CTES,
    """SELECT arrival_seq, symbol, session_id, event_time, status, id_after AS last_update_id
    FROM walked WHERE publishes""",
)

SEQUENCE_GAPS = query(
    DEPTH_CTES,
    """SELECT symbol, session_id, arrival_seq, event_time, id_before + 1 AS expected_id,
        first_update_id AS received_id, first_update_id - id_before - 1 AS missed_updates, step <= 10 AS in_warmup
    FROM walked WHERE status = 'gap'""",
)

RESYNC_SESSIONS = query(
    DEPTH_CTES,
    """counted AS (SELECT symbol, session_id, count(*) AS diff_count FROM diffs GROUP BY ALL
    ), outcomes AS (
        SELECT symbol, session_id, count(*) FILTER (publishes) AS books, bool_or(status = 'gap') AS has_gap,
            min(event_time) FILTER (publishes) AS first_published, max(event_time) FILTER (publishes) AS last_published
        FROM walked GROUP BY ALL
    )""",
    """SELECT symbol, session_id, coalesce(diff_count, 0) AS diffs, coalesce(books, 0) AS published,
        CASE WHEN last_update_id IS NULL THEN 'no_snapshot' WHEN has_gap THEN 'gap' ELSE 'closed' END AS end_reason,
        first_published, last_published,
        lead(first_published) OVER (PARTITION BY symbol ORDER BY first_published NULLS LAST, session_id)
            - last_published AS resume_ms
    FROM counted FULL JOIN snapshots USING (symbol, session_id) LEFT JOIN outcomes USING (symbol, session_id)""",
)

REBUILD_BOOKS = query(DEPTH_CTES, REBUILT_BOOKS_CTES, "SELECT * FROM published")

BOOK_AS_OF = query(
    DEPTH_CTES,
    f"""chosen AS (
        SELECT symbol, session_id FROM snapshots WHERE epoch_us(received_at) < 1000 * {CUTOFF}
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY epoch_us(received_at) // 1000 DESC, session_id DESC) = 1
    ), ids AS (
        SELECT symbol, session_id, arg_max(update_id, step) AS last_update_id
        FROM messages JOIN chosen USING (symbol, session_id)
        WHERE epoch_us(received_at) < 1000 * {CUTOFF} GROUP BY ALL
    )""",
    f"""SELECT symbol, session_id, last_update_id, side, price, quantity
    FROM writes JOIN ids USING (symbol, session_id) WHERE epoch_us(received_at) < 1000 * {CUTOFF}
    QUALIFY lead(step) OVER {_OF_LEVEL} IS NULL AND NOT deletes""",
)

TOP_LEVELS = query(
    DEPTH_CTES,
    _RANKED,
    "SELECT symbol, session_id, side, level_rank, price, quantity FROM ranked",
)

FINAL_BOOKS = query(
    DEPTH_CTES,
    _RANKED,
    _BOOK_IDS,
    f"""SELECT session_id, upper(symbol) AS symbol, book_id AS last_update_id, {collect_side_levels("bid")}, {collect_side_levels("ask")}
    FROM book_ids LEFT JOIN ranked USING (symbol, session_id) GROUP BY 1, 2, 3""",
)

MERGE_BOOK_LEVELS = query(
    DEPTH_CTES,
    "SELECT symbol, session_id, side, price, quantity, update_id FROM last_levels",
)

CONFLATE_DIFFS = query(
    DEPTH_CTES,
    f"""headers AS (
        SELECT symbol, session_id, {floor_to("event_time", 1000)} AS window_start, count(*) AS diffs,
            min(first_update_id) AS first_update_id, max(final_update_id) AS final_update_id
        FROM walked WHERE status = 'applied' GROUP BY 1, 2, 3
    ), net AS (
        SELECT *, {floor_to("event_time", 1000)} AS window_start FROM writes WHERE step > 0
        QUALIFY step = max(step) OVER (PARTITION BY symbol, session_id, window_start, side, price)
    )""",
    f"""SELECT symbol, session_id, window_start, diffs, first_update_id, final_update_id,
        {collect_side_levels("bid")}, {collect_side_levels("ask")}
    FROM headers LEFT JOIN net USING (symbol, session_id, window_start) GROUP BY 1, 2, 3, 4, 5, 6""",
)

LEVEL_VERSIONS = query(
    DEPTH_CTES,
    f"""changes AS (
        SELECT *, if(deletes, NULL, quantity) AS held FROM writes
        QUALIFY held IS DISTINCT FROM lag(held) OVER {_OF_LEVEL}
    )""",
    f"""SELECT symbol, session_id, side, price, update_id AS from_update_id,
        lead(update_id) OVER {_OF_LEVEL} AS to_update_id, quantity,
        lead(if(deletes, 'delete', 'update')) OVER {_OF_LEVEL} AS ended_by
    FROM changes QUALIFY NOT deletes""",
)

LIQUIDITY_TURNOVER = query(
    DEPTH_CTES,
    f"changes AS (SELECT *, quantity::DOUBLE - lag(quantity::DOUBLE, 1, 0) OVER {_OF_LEVEL} AS change FROM writes)",
    f"""SELECT symbol, {floor_to("event_time", 60000)} AS minute_start, side, count(*) AS entries,
        sum(greatest(change, 0)) AS added_quantity, sum(greatest(-change, 0)) AS removed_quantity
    FROM changes WHERE step > 0 GROUP BY 1, 2, 3""",
)

RESYNC_DRIFT = query(
    DEPTH_CTES,
    _BOOK_IDS,
    """links AS (
        SELECT symbol, session_id, lead(session_id) OVER turn AS next_session_id,
            lead(last_update_id) OVER turn AS next_id
        FROM snapshots WINDOW turn AS (PARTITION BY symbol ORDER BY epoch_us(received_at) // 1000, session_id)
        QUALIFY next_session_id IS NOT NULL
    ), successors AS (
        SELECT links.symbol, links.session_id, side, price, quantity
        FROM links JOIN writes w ON w.session_id = next_session_id AND step = 0
    ), compared AS (
        SELECT symbol, session_id, l.quantity AS was, s.quantity AS now
        FROM last_levels l FULL JOIN successors s USING (symbol, session_id, side, price)
    )""",
    """SELECT symbol, session_id, next_session_id, next_id - book_id AS missed_updates,
        count(now) FILTER (was IS NULL) AS added, count(was) FILTER (now IS NULL) AS removed,
        count(*) FILTER (was <> now) AS changed, count(*) FILTER (was = now) AS unchanged
    FROM links JOIN book_ids USING (symbol, session_id) LEFT JOIN compared USING (symbol, session_id)
    GROUP BY 1, 2, 3, 4""",
)
