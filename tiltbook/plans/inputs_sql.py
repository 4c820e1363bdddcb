"""DuckDB CTEs and expression builders shared by the reference SQL queries.

These favor simplicity over scalability so that they validate the Spark code independently
instead of mirroring it. For example, sessions are replayed one diff at a time in a recursive CTE.
"""

CUTOFF = "epoch_ms(TIMESTAMP '2026-06-10')"


def query(*parts: str) -> str:
    """Combine CTEs and a final ``SELECT`` into one statement."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])} {parts[-1]}"


def number(text: str) -> str:
    """Return SQL that parses a string as a double, or yields null if it is not numeric."""
    pattern = r" *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast(trim({text}) AS DOUBLE) END"


def parse_bigint(text: str) -> str:
    """Return SQL that parses a string as a bigint, or yields null if it is not an integer."""
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def floor_to(epoch_ms: str, width_ms: int | str) -> str:
    """Return SQL that floors epoch milliseconds to the start of the enclosing window."""
    return f"({epoch_ms} - ({epoch_ms} % {width_ms} + {width_ms}) % {width_ms})"


def hour_label(epoch_ms: str) -> str:
    """Return SQL that formats epoch milliseconds as a ``yyyy-MM-dd--HH`` hour label."""
    return f"strftime(make_timestamp({epoch_ms} * 1000), '%Y-%m-%d--%H')"


def round_half_up(value: str, decimals: int) -> str:
    """Return SQL that rounds a double half away from zero, using its shortest decimal representation."""
    return f"CASE WHEN isfinite({value}) THEN ({format_decimal(value, decimals)})::DOUBLE ELSE {value} END"


def format_decimal(value: str, decimals: int) -> str:
    """Return SQL that formats a double to ``decimals`` places, keeping the minus sign if it rounds to zero."""
    digits = f"try_cast(abs({value})::VARCHAR AS DECIMAL(38, 20))::DECIMAL(38, {decimals})::VARCHAR"
    return f"""CASE WHEN isnan({value}) THEN 'NaN'
        ELSE if(signbit({value}), '-', '') || if(isinf({value}), 'Infinity', {digits}) END"""


def weighted_depth(levels: str, depth: int | str = 10) -> str:
    """Return SQL for the linearly weighted quantity of the top ``depth`` numeric levels."""
    terms = f"[l.quantity * (1::DOUBLE - (i - 1) * (1::DOUBLE / {depth})) FOR l, i IN {levels}[1:{depth}]]"
    return f"list_reduce(list_prepend(0::DOUBLE, {terms}), lambda total, term: total + term)"


def imbalance_ratio(bid_depth: str, ask_depth: str) -> str:
    """Return SQL for the imbalance between weighted bid and ask depths, or 0 if they sum to zero."""
    return f"if({bid_depth} + {ask_depth} = 0, 0, ({bid_depth} - {ask_depth}) / ({bid_depth} + {ask_depth}))"


def _numeric_levels(levels: str) -> str:
    return f"[{{'price': {number('l.price')}, 'quantity': {number('l.quantity')}}} FOR l IN {levels}]"


def _is_plain_decimal(text: str) -> str:
    return rf"coalesce(regexp_full_match({text}, '[0-9]+(\.[0-9]+)?'), false)"


STORED_MEASURES = f"""{round_half_up("imbalance", 6)} AS imbalance,
    {round_half_up("weighted_bids", 4)} AS weighted_bids, {round_half_up("weighted_asks", 4)} AS weighted_asks"""

RECORDED_EVENTS_CTE = "published AS (SELECT DISTINCT * FROM book_events)"

# Requires ``published``. Defines ``typed``, ``valid``, ``quoted``, ``winners`` (latest book per symbol and second)
# and ``closed`` (the subset whose windows the watermark has closed).
METRIC_CTES = f"""
typed AS (
    SELECT *, coalesce(symbol IS NOT NULL AND event_time IS NOT NULL AND last_update_id IS NOT NULL
        AND b IS NOT NULL AND a IS NOT NULL
        AND len([l FOR l IN b || a IF l.price IS NULL OR l.quantity IS NULL]) = 0, false) AS is_valid
    FROM (SELECT *, {_numeric_levels("bids")} AS b, {_numeric_levels("asks")} AS a FROM published)
), valid AS (
    SELECT *, {imbalance_ratio("weighted_bids", "weighted_asks")} AS imbalance, window_start + 1000 AS window_end
    FROM (SELECT *, {weighted_depth("b")} AS weighted_bids, {weighted_depth("a")} AS weighted_asks,
                 {floor_to("event_time", 1000)} AS window_start
          FROM typed WHERE is_valid)
), quoted AS (
    SELECT *, (b[1].price + a[1].price) / 2 AS mid FROM valid
    WHERE b[1].price < a[1].price
      AND len([l FOR l IN b || a
               IF NOT (isfinite(l.price) AND isfinite(l.quantity) AND l.price > 0 AND l.quantity > 0)]) = 0
      AND len([i FOR i IN range(1, len(b)) IF b[i + 1].price > b[i].price]) = 0
      AND len([i FOR i IN range(1, len(a)) IF a[i + 1].price < a[i].price]) = 0
), winners AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY last_update_id DESC, arrival_seq) = 1
), closed AS (
    SELECT * FROM winners WHERE window_end + 2000 <= (SELECT max(event_time) FROM valid)
)"""
EVENTS_CTES = f"{RECORDED_EVENTS_CTE}, {METRIC_CTES}"

RECORDED_DEPTH_CTES = "all_diffs AS (FROM depth_diffs), all_snapshots AS (SELECT *, 0 AS arrival_seq FROM depth_snapshots)"

HAS_DECIMAL_LEVELS = f"""bids IS NOT NULL AND asks IS NOT NULL
    AND len([l FOR l IN bids || asks IF NOT ({_is_plain_decimal("l.price")} AND {_is_plain_decimal("l.quantity")})]) = 0"""

BEST_PRICE_ORDER = "if(side = 'bid', -1, 1) * price::DOUBLE, price"

# Requires ``all_snapshots`` and ``all_diffs``. Defines the valid ``snapshots`` and ``diffs``, ``walked`` (diffs through
# the first gap), ``writes`` (level updates from snapshots and applied diffs) and ``last_levels`` (final book state).
SESSIONS_CTES = f"""
diffs AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol, session_id ORDER BY arrival_seq) AS step FROM all_diffs
    WHERE event_time IS NOT NULL AND first_update_id IS NOT NULL AND final_update_id IS NOT NULL
      AND {HAS_DECIMAL_LEVELS}
), snapshots AS MATERIALIZED (
    SELECT * FROM all_snapshots WHERE last_update_id IS NOT NULL AND {HAS_DECIMAL_LEVELS}
    QUALIFY row_number() OVER (PARTITION BY symbol, session_id ORDER BY arrival_seq) = 1
), walk(symbol, session_id, step, status, id_before, id_after) AS (
    SELECT symbol, session_id, 0::BIGINT, 'snapshot', NULL::BIGINT, last_update_id FROM snapshots
    UNION ALL
    SELECT d.symbol, d.session_id, d.step,
           CASE WHEN final_update_id <= id_after THEN 'stale'
                WHEN first_update_id > id_after + 1 THEN 'gap' ELSE 'applied' END,
           id_after, greatest(id_after, final_update_id)
    FROM walk w JOIN diffs d ON d.symbol = w.symbol AND d.session_id = w.session_id AND d.step = w.step + 1
    WHERE status <> 'gap'
), walked AS (
    SELECT *, status <> 'gap' AND step > 10 AS publishes FROM diffs JOIN walk USING (symbol, session_id, step)
), messages AS (
    SELECT symbol, session_id, step, final_update_id AS update_id, received_at, event_time, bids, asks
    FROM walked WHERE status = 'applied'
    UNION ALL
    SELECT symbol, session_id, 0, last_update_id, received_at, NULL, bids, asks FROM snapshots
), writes AS (
    SELECT * EXCLUDE (level), level.price, level.quantity, step > 0 AND level.quantity = '0.00000000' AS deletes
    FROM (SELECT * EXCLUDE (bids, asks), 'bid' AS side, unnest(bids) AS level, generate_subscripts(bids, 1) AS place
          FROM messages
          UNION ALL
          SELECT * EXCLUDE (bids, asks), 'ask', unnest(asks), generate_subscripts(asks, 1) FROM messages)
    QUALIFY place = max(place) OVER (PARTITION BY symbol, session_id, step, side, level.price)
), last_levels AS (
    SELECT * FROM writes QUALIFY step = max(step) OVER (PARTITION BY symbol, session_id, side, price) AND NOT deletes
)"""
DEPTH_CTES = f"{RECORDED_DEPTH_CTES}, {SESSIONS_CTES}"


def collect_side_levels(side: str) -> str:
    """Return SQL that aggregates one side's level rows into a list, best price first."""
    level = "{'price': price, 'quantity': quantity}"
    return f"coalesce(list({level} ORDER BY {BEST_PRICE_ORDER}) FILTER (side = '{side}'), []) AS {side}s"


# Requires ``SESSIONS_CTES``. Defines ``published``: the book rebuilt from level updates as of each publishing diff.
REBUILT_BOOKS_CTES = f"""
spans AS (
    SELECT *, lead(step) OVER (PARTITION BY symbol, session_id, side, price ORDER BY step) AS next_step FROM writes
), visible AS (
    SELECT d.arrival_seq, side, price, quantity
    FROM walked d JOIN spans s ON s.symbol = d.symbol AND s.session_id = d.session_id
     AND s.step <= d.step AND d.step < coalesce(next_step, d.step + 1)
    WHERE publishes AND NOT deletes
    QUALIFY row_number() OVER (PARTITION BY d.arrival_seq, side ORDER BY {BEST_PRICE_ORDER}) <= 20
), published AS (
    SELECT arrival_seq, session_id, upper(symbol) AS symbol, event_time, id_after AS last_update_id,
           {collect_side_levels("bid")}, {collect_side_levels("ask")}
    FROM walked LEFT JOIN visible USING (arrival_seq) WHERE publishes GROUP BY 1, 2, 3, 4, 5
)"""

# Defines ``fields`` (parsed archive lines), ``sound`` (valid lines) and ``history`` (deduplicated valid lines).
HISTORY_CTES = rf"""
fields AS (
    SELECT line_id, line_text, split_part(file_path, '/', 1) AS folder, len(f) AS field_count, f[1] AS symbol,
           {parse_bigint("f[2]")} AS window_start, {parse_bigint("f[3]")} AS window_end, {number("f[4]")} AS imbalance,
           {number("f[5]")} AS weighted_bids, {number("f[6]")} AS weighted_asks
    FROM (SELECT *, string_split(line_text, ',') AS f FROM archive_lines)
    WHERE NOT regexp_matches(line_text, '[\r\n]')
), sound AS (
    SELECT * FROM fields
    WHERE field_count = 6 AND symbol <> '' AND window_start % 1000 = 0 AND window_end = window_start + 1000
      AND isfinite(imbalance) AND isfinite(weighted_bids) AND isfinite(weighted_asks)
), history AS MATERIALIZED (
    SELECT symbol, window_start, window_end, imbalance, weighted_bids, weighted_asks FROM sound
    QUALIFY line_id = max(line_id) OVER (PARTITION BY symbol, window_start)
)"""


def _pivot_field(field_name: str) -> str:
    return f"coalesce(max(field_text) FILTER (field_name = '{field_name}'), '0')"


STORED_LATEST_CTE = f"""
stored AS (
    SELECT store_key[18:] AS symbol, {parse_bigint(_pivot_field("window_start"))} AS window_start,
           {parse_bigint(_pivot_field("window_end"))} AS window_end, {number(_pivot_field("imbalance"))} AS imbalance,
           {number(_pivot_field("weighted_bids"))} AS weighted_bids, {number(_pivot_field("weighted_asks"))} AS weighted_asks
    FROM latest_hashes WHERE starts_with(store_key, 'imbalance:detail:') GROUP BY store_key
)"""

# Requires ``METRIC_CTES``. Defines ``newest``: the latest window per symbol, rounded to storage precision.
LATEST_WINDOW_CTE = f"""
newest AS (
    SELECT symbol, window_start, window_end, {STORED_MEASURES} FROM winners
    QUALIFY window_end = max(window_end) OVER (PARTITION BY symbol)
)"""

# Requires ``METRIC_CTES``. Joins each second's quote to those 1, 5 and 10 seconds later to compute forward returns.
RETURNS_CTES = """
quotes AS (
    SELECT * FROM quoted
    QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY last_update_id DESC, arrival_seq) = 1
), paired AS (
    SELECT q.*, 10000 * (later.mid / q.mid - 1) AS return_bps
    FROM (SELECT *, unnest([1, 5, 10]) AS horizon_seconds FROM quotes) q
    JOIN quotes later ON later.symbol = q.symbol AND later.window_start = q.window_start + 1000 * horizon_seconds
)"""

WINDOW_COLUMNS = (
    "symbol, window_start, window_end, imbalance, weighted_bids, weighted_asks"
)
