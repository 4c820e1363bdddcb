"""DuckDB SQL for the queries in ``archive``."""

from tiltbook.plans.inputs_sql import (
    EVENTS_CTES,
    HISTORY_CTES,
    WINDOW_COLUMNS,
    hour_label,
    format_decimal,
    query,
)

_IS_HOUR_FOLDER = (
    "strftime(try_strptime(folder, '%Y-%m-%d--%H'), '%Y-%m-%d--%H') = folder"
)

WRITE_CSV_ARCHIVE = query(
    EVENTS_CTES,
    f"""SELECT concat_ws(',', symbol, window_start, window_end, {format_decimal("imbalance", 6)},
                     {format_decimal("weighted_bids", 4)}, {format_decimal("weighted_asks", 4)}) AS line_text,
        {hour_label("window_start")} AS dt_hour
    FROM winners""",
)

WRITE_PARQUET_ARCHIVE = query(
    EVENTS_CTES,
    f"SELECT {WINDOW_COLUMNS}, {hour_label('window_start')} AS dt_hour FROM winners",
)

HISTORY_TABLE = query(
    HISTORY_CTES,
    rf"""SELECT nullif(symbol, '') AS symbol, window_start, window_end, imbalance, weighted_bids, weighted_asks,
        folder AS dt_hour
    FROM fields WHERE regexp_matches(line_text, '\S') AND {_IS_HOUR_FOLDER} AND folder >= '2026-06-01--00'""",
)

READ_HISTORY_RANGE = query(
    HISTORY_CTES,
    f"""SELECT {WINDOW_COLUMNS}, folder AS dt_hour FROM sound
    WHERE {_IS_HOUR_FOLDER} AND folder BETWEEN '2026-06-03--00' AND '2026-06-09--23'""",
)

COMPACT_HISTORY = query(
    HISTORY_CTES,
    """repeats AS (
        SELECT symbol, window_start, count(*) AS copies,
            count(DISTINCT (imbalance, weighted_bids, weighted_asks)) > 1 AS conflicting
        FROM sound GROUP BY ALL
    )""",
    f"""SELECT {WINDOW_COLUMNS}, {hour_label("window_start")} AS dt_hour, copies, conflicting
    FROM history JOIN repeats USING (symbol, window_start)""",
)

ARCHIVE_FOLDER_AUDIT = query(
    HISTORY_CTES,
    f"""judged AS (
        SELECT line_id, {hour_label("window_start")} <> folder AS is_misfiled,
            line_id < max(line_id) OVER (PARTITION BY symbol, window_start) AS is_superseded
        FROM sound
    )""",
    """SELECT split_part(file_path, '/', 1) AS folder, count(DISTINCT file_path) AS files, count(*) AS lines,
        count(*) FILTER (judged.line_id IS NULL) AS damaged, count(*) FILTER (is_misfiled) AS misfiled,
        count(*) FILTER (is_superseded) AS superseded
    FROM archive_lines LEFT JOIN judged USING (line_id) GROUP BY 1""",
)
