"""Reference SQL (DuckDB) for serving, reconciliation, level lives and smoothing."""

from bookdepth.operators.analytics_sql import SERIES_SQL
from bookdepth.operators.book_sql import ENTRIES_SQL
from bookdepth.operators.history_sql import HISTORY_ROWS_SQL

_UNTIL_US = 1791198000000000  # 2026-10-05 11:00:00 UTC in epoch microseconds

_SERIES = HISTORY_ROWS_SQL + """,
complete AS (SELECT * FROM history WHERE symbol IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
             AND imbalance IS NOT NULL AND weighted_bids IS NOT NULL AND weighted_asks IS NOT NULL),
value_series AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, window_end ORDER BY dt_hour DESC, file_name DESC, line_no DESC) AS rn
    FROM complete) WHERE rn = 1)"""

LATEST_RECONCILE_SQL = "WITH" + _SERIES + """,
store AS (
  SELECT substr(store_key, 18) AS symbol,
         max(value) FILTER (WHERE field = 'window_end') AS we, max(value) FILTER (WHERE field = 'imbalance') AS imb
  FROM latest_dump WHERE starts_with(store_key, 'imbalance:detail:') AND field IS NOT NULL GROUP BY 1),
store_typed AS (
  SELECT symbol, CASE WHEN regexp_full_match(we, '-?[0-9]+') THEN TRY_CAST(we AS BIGINT) END AS store_window_end,
         TRY_CAST(imb AS DOUBLE) AS store_imbalance FROM store),
newest AS (
  SELECT symbol, arg_max(window_end, (window_end, dt_hour, file_name, line_no)) AS history_window_end,
         arg_max(imbalance, (window_end, dt_hour, file_name, line_no)) AS history_imbalance
  FROM complete GROUP BY symbol)
SELECT coalesce(s.symbol, n.symbol) AS symbol, s.store_window_end, n.history_window_end, s.store_imbalance,
       n.history_imbalance,
       CASE WHEN s.symbol IS NULL THEN 'missing_in_store' WHEN n.symbol IS NULL THEN 'missing_in_history'
            WHEN s.store_window_end IS NULL OR s.store_window_end < n.history_window_end THEN 'store_behind'
            WHEN s.store_window_end > n.history_window_end THEN 'store_ahead' ELSE 'same_window' END AS status
FROM store_typed s FULL OUTER JOIN newest n ON s.symbol = n.symbol
"""

VIEWER_LOAD_SQL = f"""
WITH v AS (
  SELECT client_id, upper(replace(symbol_text, 'ß', 'ss')) AS symbol, epoch_us(connected_at) AS c,
         least(coalesce(epoch_us(disconnected_at), {_UNTIL_US}), {_UNTIL_US}) AS e
  FROM viewer_sessions),
spans AS (SELECT * FROM v WHERE e > c),
hours AS (SELECT client_id, symbol, c, e, unnest(range(c // 3600000000, (e - 1) // 3600000000 + 1)) AS h FROM spans),
groups AS (
  SELECT symbol, strftime(make_timestamp(h * 3600000000), '%Y-%m-%d--%H') AS hour, count(*) AS clients,
         sum((least(e, (h + 1) * 3600000000) - greatest(c, h * 3600000000)) / 1e6) AS client_seconds
  FROM hours GROUP BY ALL),
started AS (SELECT symbol, strftime(make_timestamp(c), '%Y-%m-%d--%H') AS hour, count(*) AS started FROM v GROUP BY ALL)
SELECT g.symbol, g.hour, g.clients, coalesce(s.started, 0) AS started, g.client_seconds
FROM groups g LEFT JOIN started s USING (symbol, hour)
"""

SAMPLE_LATEST_SQL = "WITH" + _SERIES + f""",
v AS (
  SELECT client_id, upper(replace(symbol_text, 'ß', 'ss')) AS sym, epoch_us(connected_at) AS c,
         least(coalesce(epoch_us(disconnected_at), {_UNTIL_US}), {_UNTIL_US}) AS e
  FROM viewer_sessions),
ticks AS (SELECT client_id, sym, unnest(range(c, e, 1000000)) AS t FROM v WHERE e > c),
keyed AS (SELECT *, t // 1000 AS t_ms FROM ticks)
SELECT k.client_id, make_timestamp(k.t) AS tick, s.symbol, s.imbalance, s.weighted_bids, s.weighted_asks, s.window_end
FROM keyed k ASOF JOIN value_series s ON s.symbol = k.sym AND k.t_ms >= s.window_end
"""

LOOKUP_STREAM_SQL = "WITH" + _SERIES + """,
r AS (SELECT request_id, symbol_text, upper(replace(symbol_text, 'ß', 'ss')) AS sym, epoch_us(requested_at) // 1000 AS t_ms FROM lookup_requests)
SELECT r.request_id, s.symbol, s.imbalance, s.weighted_bids, s.weighted_asks, s.window_start, s.window_end,
       CASE WHEN s.symbol IS NULL THEN 'No data for ' || r.symbol_text END AS error
FROM r ASOF LEFT JOIN value_series s ON s.symbol = r.sym AND r.t_ms >= s.window_end
"""

LEVEL_LIFETIMES_SQL = "WITH" + ENTRIES_SQL + """,
ordered AS (
  SELECT *, coalesce(NOT lag(is_delete) OVER w, false) AS present_before
  FROM entries WINDOW w AS (PARTITION BY session_id, side, price ORDER BY position, idx)),
effective AS (SELECT * FROM ordered WHERE NOT is_delete OR present_before),
lives AS (
  SELECT *, sum(CASE WHEN NOT is_delete AND NOT present_before THEN 1 ELSE 0 END)
              OVER (PARTITION BY session_id, side, price ORDER BY position, idx) AS life
  FROM effective)
SELECT session_id, side, price, arg_min(arrival_seq, (position, idx)) AS born_seq,
       max(arrival_seq) FILTER (WHERE is_delete) AS died_seq,
       CAST(count(*) FILTER (WHERE NOT is_delete) AS INTEGER) AS updates
FROM lives GROUP BY session_id, side, price, life
"""

IMBALANCE_EWMA_SQL = "WITH RECURSIVE" + SERIES_SQL + """,
s AS (SELECT symbol, window_start, imbalance, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS rn
      FROM series WHERE NOT isnan(imbalance)),
e AS (
  SELECT symbol, rn, window_start, imbalance, imbalance AS ewma FROM s WHERE rn = 1
  UNION ALL
  SELECT s.symbol, s.rn, s.window_start, s.imbalance, 0.2 * s.imbalance + 0.8 * e.ewma
  FROM e JOIN s ON s.symbol = e.symbol AND s.rn = e.rn + 1)
SELECT symbol, window_start, imbalance, ewma FROM e
"""
