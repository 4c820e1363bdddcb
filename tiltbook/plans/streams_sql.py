"""DuckDB SQL for the expected output of the queries in ``streams`` after all input is processed."""

from tiltbook.plans.inputs_sql import (
    EVENTS_CTES,
    WINDOW_COLUMNS,
    floor_to,
    query,
    round_half_up,
)

STREAM_IMBALANCE = query(EVENTS_CTES, f"SELECT {WINDOW_COLUMNS} FROM closed")

STREAM_IMBALANCE_BARS = query(
    EVENTS_CTES,
    f"""SELECT symbol, {floor_to("window_start", 60000)} AS minute_start, count(*) AS windows,
        arg_min(imbalance, window_start) AS open_imbalance, max(imbalance) AS high_imbalance,
        min(imbalance) AS low_imbalance, arg_max(imbalance, window_start) AS close_imbalance,
        avg(imbalance) AS mean_imbalance
    FROM winners WHERE isfinite(imbalance) AND minute_start + 62000 <= (SELECT max(event_time) FROM valid)
    GROUP BY 1, 2""",
)

STREAM_SLIDING_IMBALANCE = query(
    EVENTS_CTES,
    f"""covered AS (
        SELECT symbol, imbalance, {floor_to("event_time", 2000)} - unnest(range(0, 10000, 2000)) AS window_start
        FROM quoted
    )""",
    """SELECT symbol, window_start, window_start + 10000 AS window_end, count(*) AS books,
        avg(imbalance) AS mean_imbalance, min(imbalance) AS min_imbalance, max(imbalance) AS max_imbalance
    FROM covered WHERE window_start + 12000 <= (SELECT max(event_time) FROM quoted) GROUP BY 1, 2""",
)

STREAM_SILENT_SYMBOLS = query(
    EVENTS_CTES,
    """pauses AS (
        SELECT *, event_time - lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS pause FROM valid
    ), spells AS (
        SELECT *, count(*) FILTER (pause > 5000) OVER (PARTITION BY symbol ORDER BY event_time) AS spell FROM pauses
    )""",
    """SELECT symbol, min(event_time) AS first_time, max(event_time) AS last_time, max(last_update_id) AS last_update_id
    FROM spells GROUP BY symbol, spell HAVING last_time + 7000 <= (SELECT max(event_time) FROM valid)""",
)

STREAM_DISTINCT_BOOKS = query(
    EVENTS_CTES,
    """SELECT symbol, event_time, last_update_id, bids, asks, arrival_seq FROM valid
    QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY symbol, event_time, last_update_id)""",
)

STREAM_LATEST_CHANGES = query(
    EVENTS_CTES,
    f"served AS (SELECT symbol, window_end, {round_half_up('imbalance', 6)} AS imbalance FROM closed)",
    """SELECT *, lag(imbalance) OVER (PARTITION BY symbol ORDER BY window_end) AS previous_imbalance FROM served
    QUALIFY imbalance IS DISTINCT FROM previous_imbalance""",
)

STREAM_PRESSURE_ALERTS = query(
    EVENTS_CTES,
    """leaning AS (
        SELECT *, if(imbalance > 0, 'bid', 'ask') AS side FROM closed
        WHERE abs(imbalance) >= 0.5 AND NOT isnan(imbalance)
    ), runs AS (
        SELECT *, window_start - 1000 * row_number() OVER (PARTITION BY symbol, side ORDER BY window_start) AS run
        FROM leaning
    )""",
    """SELECT symbol, min(window_start) OVER whole AS run_start, side, window_end AS alert_time, imbalance FROM runs
    WINDOW whole AS (PARTITION BY symbol, side, run ORDER BY window_start) QUALIFY row_number() OVER whole = 3""",
)
