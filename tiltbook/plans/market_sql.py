"""DuckDB SQL for the exact queries in ``market``."""

from tiltbook.plans.inputs_sql import (
    EVENTS_CTES,
    RETURNS_CTES,
    floor_to,
    hour_label,
    query,
)

QUOTE_BARS = query(
    EVENTS_CTES,
    f"""holding AS (
        SELECT *, lead(event_time, 1, minute_start + 60000)
            OVER (PARTITION BY symbol, minute_start ORDER BY event_time, arrival_seq) - event_time AS held
        FROM (SELECT *, {floor_to("event_time", 60000)} AS minute_start FROM quoted)
    )""",
    """SELECT symbol, minute_start, count(*) AS quotes, first(mid ORDER BY event_time, arrival_seq) AS open_mid,
        max(mid) AS high_mid, min(mid) AS low_mid, last(mid ORDER BY event_time, arrival_seq) AS close_mid,
        sum(held * 10000 * (a[1].price - b[1].price) / mid) / sum(held) AS spread_bps,
        sum(held * imbalance) / sum(held) AS mean_imbalance
    FROM holding GROUP BY 1, 2""",
)

SWEEP_COSTS = query(
    EVENTS_CTES,
    f"""sides AS (
        SELECT arrival_seq, symbol, {hour_label("event_time")} AS dt_hour, mid,
            unnest(['bid', 'ask']) AS side, unnest([b, a]) AS levels
        FROM quoted
    ), ladder AS (
        SELECT * EXCLUDE (levels), unnest(levels, recursive := true), generate_subscripts(levels, 1) AS place FROM sides
    ), ahead AS (
        SELECT *, coalesce(sum(price * quantity) OVER (PARTITION BY arrival_seq, side ORDER BY place
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS worth_ahead
        FROM ladder
    ), takes AS (
        SELECT *, least(price * quantity, greatest(notional - worth_ahead, 0)) AS worth
        FROM (SELECT *, unnest([10, 1000, 100000])::BIGINT AS notional FROM ahead)
    ), orders_placed AS (
        SELECT symbol, dt_hour, side, notional, sum(worth) / notional AS fill,
            10000 * abs(sum(worth) / sum(worth / price) / mid - 1) AS cost_bps
        FROM takes GROUP BY arrival_seq, symbol, dt_hour, side, notional, mid
    )""",
    """SELECT symbol, dt_hour, side, notional, count(*) AS books, avg(fill) AS mean_fill, avg(cost_bps) AS mean_cost_bps
    FROM orders_placed GROUP BY ALL""",
)

FORWARD_RETURNS_BY_IMBALANCE = query(
    EVENTS_CTES,
    RETURNS_CTES,
    """SELECT horizon_seconds, least(floor((imbalance + 1) * 4), 7)::INT AS imbalance_bin, count(*) AS pairs,
        avg(return_bps) AS mean_return_bps, count(*) FILTER (return_bps > 0.000001) AS ups,
        count(*) FILTER (return_bps < -0.000001) AS downs
    FROM paired GROUP BY 1, 2""",
)
