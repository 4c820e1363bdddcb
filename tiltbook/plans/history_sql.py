"""DuckDB SQL for the exact queries in ``history``."""

from tiltbook.plans.inputs_sql import HISTORY_CTES, hour_label, query

_PEARSON = """if(min(x.imbalance) < max(x.imbalance) AND min(y.imbalance) < max(y.imbalance),
    corr(x.imbalance, y.imbalance), NULL)"""
_CORRELATIONS = f"""
correlations AS MATERIALIZED (
    SELECT x.symbol AS symbol_a, y.symbol AS symbol_b, lag_seconds, count(*) AS pairs, {_PEARSON} AS correlation
    FROM (SELECT *, unnest([-1, 0, 1]) AS lag_seconds FROM history) x
    JOIN history y ON y.window_start = x.window_start + 1000 * lag_seconds AND x.symbol < y.symbol
    GROUP BY 1, 2, 3 HAVING pairs >= 60
)"""

HISTORY_STATS = query(
    HISTORY_CTES,
    f"""periods AS (
        SELECT *, unnest(['hour', 'day', 'all']) AS grain, unnest([dt_hour, dt_hour[:10], 'all']) AS period
        FROM (SELECT *, {hour_label("window_start")} AS dt_hour FROM history)
    )""",
    """SELECT symbol, grain, period, count(*) AS windows, avg(imbalance) AS mean_imbalance,
        min(imbalance) AS min_imbalance, max(imbalance) AS max_imbalance, stddev_samp(imbalance) AS stddev_imbalance,
        avg((imbalance > 0)::INT) AS bid_heavy_share, avg(weighted_bids + weighted_asks) AS mean_depth
    FROM periods GROUP BY 1, 2, 3""",
)

MOST_LOPSIDED_SYMBOLS = query(
    HISTORY_CTES,
    f"""hours AS (
        SELECT {hour_label("window_start")} AS dt_hour, symbol, count(*) AS windows, avg(abs(imbalance)) AS lopsidedness
        FROM history GROUP BY 1, 2 HAVING windows >= 10
    )""",
    """SELECT dt_hour,
        row_number() OVER (PARTITION BY dt_hour ORDER BY round(lopsidedness, 9) DESC, symbol)::INT AS symbol_rank,
        symbol, windows, lopsidedness
    FROM hours QUALIFY symbol_rank <= 5""",
)

HISTORY_GAPS = query(
    HISTORY_CTES,
    """holes AS (
        SELECT symbol, lag(window_end) OVER (PARTITION BY symbol ORDER BY window_start) AS gap_start,
            window_start AS gap_end
        FROM history QUALIFY gap_start < gap_end
    ), seconds AS (SELECT DISTINCT window_start FROM history)""",
    """SELECT *, (gap_end - gap_start) // 1000 AS missing_seconds,
        NOT EXISTS (FROM seconds WHERE window_start >= gap_start AND window_start < gap_end) AS job_down
    FROM holes""",
)

ROLLING_IMBALANCE = query(
    HISTORY_CTES,
    """baselines AS (
        SELECT symbol, window_start, imbalance, count(*) OVER past AS baseline_rows,
            avg(imbalance) OVER past AS baseline_mean, stddev_samp(imbalance) OVER past AS deviation
        FROM history
        WINDOW past AS (PARTITION BY symbol ORDER BY window_start RANGE BETWEEN 60000 PRECEDING AND 1000 PRECEDING)
    )""",
    """SELECT * EXCLUDE (deviation),
        if(baseline_rows >= 30 AND deviation >= 0.000001, (imbalance - baseline_mean) / deviation, NULL) AS z_score,
        coalesce(abs(z_score) >= 3, false) AS is_spike
    FROM baselines""",
)

SMOOTHED_IMBALANCE = query(
    HISTORY_CTES,
    """steps AS MATERIALIZED (
        SELECT *, row_number() OVER turn AS step, (window_start - lag(window_start) OVER turn) / 1000 AS pause,
            if(pause <= 300, pow(0.5, pause / 10), 0) AS kept
        FROM history WINDOW turn AS (PARTITION BY symbol ORDER BY window_start)
    ), average AS (
        SELECT symbol, step, window_start, imbalance, imbalance AS smoothed FROM steps WHERE step = 1
        UNION ALL
        SELECT s.symbol, s.step, s.window_start, s.imbalance, kept * smoothed + (1 - kept) * s.imbalance
        FROM average JOIN steps s ON s.symbol = average.symbol AND s.step = average.step + 1
    )""",
    "SELECT * EXCLUDE (step) FROM average",
)

PRESSURE_RUNS = query(
    HISTORY_CTES,
    """breaks AS (
        SELECT *, imbalance > 0 AS bid_heavy,
            lag(window_end) OVER turn <> window_start OR lag(imbalance > 0) OVER turn <> bid_heavy AS is_break
        FROM history WINDOW turn AS (PARTITION BY symbol ORDER BY window_start)
    ), runs AS (
        SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY symbol ORDER BY window_start) AS run FROM breaks
    )""",
    """SELECT symbol, min(window_start) AS run_start, max(window_end) AS run_end, bid_heavy, count(*) AS windows,
        max(abs(imbalance)) AS peak
    FROM runs GROUP BY symbol, run, bid_heavy""",
)

IMBALANCE_AUTOCORRELATION = query(
    HISTORY_CTES,
    f"""SELECT x.symbol, lag_seconds, count(*) AS pairs, {_PEARSON} AS correlation
    FROM (SELECT *, unnest([1, 2, 5, 10, 30, 60]) AS lag_seconds FROM history) x
    JOIN history y ON y.symbol = x.symbol AND y.window_start = x.window_start + 1000 * lag_seconds
    GROUP BY 1, 2 HAVING pairs >= 10""",
)

SIMILAR_PATTERNS = query(
    HISTORY_CTES,
    """patterns AS (
        SELECT x.symbol, x.window_start AS match_start, list(y.imbalance ORDER BY y.window_start) AS pattern
        FROM (SELECT *, unnest(range(0, 10000, 1000)) AS ahead FROM history) x
        JOIN history y ON y.symbol = x.symbol AND y.window_start = x.window_start + ahead
        GROUP BY 1, 2 HAVING count(*) = 10
    ), probes AS (
        SELECT symbol, max(match_start) AS probe_start, arg_max(pattern, match_start) AS probe FROM patterns GROUP BY 1
    ), candidates AS (
        SELECT *, list_distance(pattern, probe) AS distance FROM patterns JOIN probes USING (symbol)
        WHERE match_start <= probe_start - 10000
    )""",
    """SELECT c.symbol,
        row_number() OVER (PARTITION BY c.symbol ORDER BY round(distance, 9), match_start)::INT AS match_rank,
        probe_start, match_start, distance, imbalance AS next_imbalance
    FROM candidates c LEFT JOIN history h ON h.symbol = c.symbol AND window_start = match_start + 10000
    QUALIFY match_rank <= 3""",
)

SYMBOL_CORRELATIONS = query(HISTORY_CTES, _CORRELATIONS, "SELECT * FROM correlations")

CORRELATED_SYMBOL_GROUPS = query(
    HISTORY_CTES,
    _CORRELATIONS,
    """links AS (
        SELECT unnest([symbol_a, symbol_b]) AS one, unnest([symbol_b, symbol_a]) AS other FROM correlations
        WHERE lag_seconds = 0 AND correlation >= 0.5
    ), reach(symbol, member) AS (
        SELECT symbol, symbol FROM history UNION SELECT symbol, other FROM reach JOIN links ON one = member
    )""",
    "SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reach GROUP BY 1",
)
