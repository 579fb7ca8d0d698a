"""Reference SQL (DuckDB) for summaries, history parsing and serving."""


DIFF_SUMMARY_SQL = """
SELECT arrival_seq, symbol, event_time, CAST(len(bids) AS INTEGER) AS n_bids, CAST(len(asks) AS INTEGER) AS n_asks,
       bids[1].price AS first_bid_price, bids[1].quantity AS first_bid_quantity
FROM (SELECT DISTINCT ON (arrival_seq) * FROM depth_diffs ORDER BY arrival_seq)
"""

SNAPSHOT_SUMMARY_SQL = """
SELECT session_id, symbol, last_update_id,
       CAST(len(list_distinct(list_transform(bids, lambda l: l.price))) AS INTEGER) AS n_bid_prices,
       CAST(len(list_distinct(list_transform(asks, lambda l: l.price))) AS INTEGER) AS n_ask_prices
FROM (SELECT DISTINCT ON (session_id) * FROM depth_snapshots ORDER BY session_id)
"""

_LONG = "CASE WHEN regexp_full_match({p}, '-?[0-9]+') THEN TRY_CAST({p} AS BIGINT) END"
_DOUBLE = ("CASE WHEN regexp_full_match({p}, '[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)') "
           "THEN TRY_CAST({p} AS DOUBLE) END")


def _piece(i: int) -> str:
    return f"string_split(line, ',')[{i}]"


HISTORY_ROWS_SQL = f"""
history AS (
  SELECT coalesce({_piece(1)}, '') AS symbol,
         {_LONG.format(p=_piece(2))} AS window_start,
         {_LONG.format(p=_piece(3))} AS window_end,
         {_DOUBLE.format(p=_piece(4))} AS imbalance,
         {_DOUBLE.format(p=_piece(5))} AS weighted_bids,
         {_DOUBLE.format(p=_piece(6))} AS weighted_asks,
         dt_hour, file_name, line_no
  FROM history_lines)"""

READ_HISTORY_SQL = "WITH" + HISTORY_ROWS_SQL + """
SELECT symbol, window_start, window_end, imbalance, weighted_bids, weighted_asks, dt_hour FROM history
"""

HISTORY_STATS_SQL = "WITH" + HISTORY_ROWS_SQL + """,
rows AS (
  SELECT DISTINCT symbol, window_start, window_end, imbalance, weighted_bids, weighted_asks FROM history
  WHERE symbol IS NOT NULL AND window_start IS NOT NULL AND imbalance IS NOT NULL AND NOT isnan(imbalance))
SELECT symbol, strftime(make_timestamp(window_start * 1000), '%Y-%m-%d--%H') AS hour,
       count(*) AS windows, avg(imbalance) AS mean_imbalance, min(imbalance) AS min_imbalance,
       max(imbalance) AS max_imbalance, avg(CASE WHEN imbalance > 0 THEN 1.0 ELSE 0.0 END) AS share_positive
FROM rows GROUP BY ALL
"""

HISTORY_COVERAGE_SQL = "WITH" + HISTORY_ROWS_SQL + """,
rows AS (SELECT DISTINCT symbol, window_start FROM history
         WHERE symbol IS NOT NULL AND window_start IS NOT NULL AND window_start % 1000 = 0)
SELECT symbol, strftime(make_timestamp(window_start * 1000), '%Y-%m-%d--%H') AS hour,
       min(window_start) AS first_window, max(window_start) AS last_window, count(*) AS present,
       CAST((max(window_start) - min(window_start)) / 1000 + 1 - count(*) AS BIGINT) AS missing
FROM rows GROUP BY ALL
"""

LOOKUP_LATEST_SQL = """
WITH hashes AS (
  SELECT substr(store_key, 18) AS symbol,
         max(value) FILTER (WHERE field = 'imbalance') AS imbalance,
         max(value) FILTER (WHERE field = 'weighted_bids') AS weighted_bids,
         max(value) FILTER (WHERE field = 'weighted_asks') AS weighted_asks,
         max(value) FILTER (WHERE field = 'window_start') AS window_start,
         max(value) FILTER (WHERE field = 'window_end') AS window_end
  FROM latest_dump WHERE starts_with(store_key, 'imbalance:detail:') AND field IS NOT NULL GROUP BY 1)
SELECT r.request_id, h.symbol,
       CASE WHEN h.symbol IS NOT NULL THEN coalesce(TRY_CAST(h.imbalance AS DOUBLE), CASE WHEN h.imbalance IS NULL THEN 0 END) END AS imbalance,
       CASE WHEN h.symbol IS NOT NULL THEN coalesce(TRY_CAST(h.weighted_bids AS DOUBLE), CASE WHEN h.weighted_bids IS NULL THEN 0 END) END AS weighted_bids,
       CASE WHEN h.symbol IS NOT NULL THEN coalesce(TRY_CAST(h.weighted_asks AS DOUBLE), CASE WHEN h.weighted_asks IS NULL THEN 0 END) END AS weighted_asks,
       CASE WHEN h.symbol IS NOT NULL THEN coalesce(TRY_CAST(h.window_start AS BIGINT), CASE WHEN h.window_start IS NULL THEN 0 END) END AS window_start,
       CASE WHEN h.symbol IS NOT NULL THEN coalesce(TRY_CAST(h.window_end AS BIGINT), CASE WHEN h.window_end IS NULL THEN 0 END) END AS window_end,
       CASE WHEN h.symbol IS NULL THEN 'No data for ' || r.symbol_text END AS error
FROM lookup_requests r LEFT JOIN hashes h ON h.symbol = upper(replace(r.symbol_text, 'ß', 'ss'))
"""
