"""Reference SQL (DuckDB) for the analysis, quality and serving queries that SQL can state exactly."""

from bookdepth.functions.reference_sql import duck_double, duck_imbalance, duck_valid
from bookdepth.operators.book_sql import BOOK_EVENTS_BODY
from bookdepth.operators.history_sql import HISTORY_ROWS_SQL
from bookdepth.operators.imbalance_sql import VALID_BOOKS_SQL, WEIGHTED_BOOKS_SQL
from bookdepth.operators.sequencing_sql import SEQUENCED_SQL

_HOUR = "strftime(make_timestamp({ms} * 1000), '%Y-%m-%d--%H')"

SERIES_SQL = WEIGHTED_BOOKS_SQL + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY last_update_id DESC, log_offset) AS rn
  FROM weighted_books),
series AS (
  SELECT symbol, window_start, window_start + 1000 AS window_end,
         {duck_imbalance('weighted_bids', 'weighted_asks')} AS imbalance, weighted_bids, weighted_asks,
         {duck_double('bids[1].price')} AS best_bid, {duck_double('asks[1].price')} AS best_ask
  FROM ranked r JOIN valid_books v USING (log_offset, symbol, event_time, last_update_id) WHERE rn = 1)"""

WINDOW_QUOTES_SQL = "WITH" + SERIES_SQL + """
SELECT symbol, window_start, best_bid, best_ask, (best_bid + best_ask) / 2 AS mid, best_ask - best_bid AS spread
FROM series
"""

IMBALANCE_MINUTE_BARS_SQL = "WITH" + SERIES_SQL + """
SELECT symbol, window_start - (window_start % 60000 + 60000) % 60000 AS minute_start,
       CAST(count(*) AS INTEGER) AS windows, arg_min(imbalance, window_start) AS first_imbalance,
       arg_max(imbalance, window_start) AS last_imbalance, min(imbalance) AS min_imbalance,
       max(imbalance) AS max_imbalance, avg(imbalance) AS mean_imbalance
FROM series WHERE NOT isnan(imbalance) GROUP BY ALL
"""

IMBALANCE_SIGN_RUNS_SQL = "WITH" + SERIES_SQL + """,
signed AS (
  SELECT *, CASE WHEN isnan(imbalance) THEN 'nan' WHEN imbalance > 0 THEN 'bid'
                 WHEN imbalance < 0 THEN 'ask' ELSE 'flat' END AS sign FROM series),
marked AS (
  SELECT *, CASE WHEN lag(sign) OVER w = sign AND lag(window_start) OVER w = window_start - 1000
                 THEN 0 ELSE 1 END AS fresh
  FROM signed WINDOW w AS (PARTITION BY symbol ORDER BY window_start)),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY symbol ORDER BY window_start) AS run FROM marked)
SELECT symbol, min(window_start) AS run_start, max(window_end) AS run_end, any_value(sign) AS sign,
       CAST(count(*) AS INTEGER) AS windows, avg(imbalance) AS mean_imbalance
FROM runs GROUP BY symbol, run
"""

IMBALANCE_CORRELATION_SQL = "WITH" + SERIES_SQL + """,
s AS (SELECT symbol, window_start, imbalance FROM series WHERE NOT isnan(imbalance)),
ref AS (SELECT window_start, imbalance AS r FROM s WHERE symbol = 'ORBXUSDT'),
pairs AS (
  SELECT s.symbol, count(r.r) AS pairs, corr(s.imbalance, r.r) AS c,
         var_pop(s.imbalance) FILTER (WHERE r.r IS NOT NULL) AS vx, var_pop(r.r) AS vy
  FROM s LEFT JOIN ref r USING (window_start) WHERE s.symbol <> 'ORBXUSDT' GROUP BY s.symbol)
SELECT symbol, pairs, CASE WHEN pairs >= 3 AND vx > 0 AND vy > 0 THEN c END AS corr FROM pairs
"""

IMBALANCE_RETURN_REGRESSION_SQL = "WITH" + SERIES_SQL + """,
w AS (SELECT symbol, window_start, imbalance, (best_bid + best_ask) / 2 AS mid FROM series
      WHERE best_bid IS NOT NULL AND best_ask IS NOT NULL AND (best_bid + best_ask) / 2 > 0 AND NOT isnan(imbalance)),
pairs AS (SELECT a.symbol, a.imbalance AS x, ln(b.mid / a.mid) AS y FROM w a
          JOIN w b ON b.symbol = a.symbol AND b.window_start = a.window_start + 1000),
fit AS (SELECT symbol, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS icpt,
               corr(x, y) AS r, var_pop(x) AS vx, var_pop(y) AS vy FROM pairs GROUP BY symbol)
SELECT symbol, n, CASE WHEN n >= 3 AND vx > 0 THEN slope END AS slope,
       CASE WHEN n >= 3 AND vx > 0 THEN icpt END AS intercept,
       CASE WHEN n >= 3 AND vx > 0 AND vy > 0 THEN r * r END AS r2
FROM fit
"""

BOOK_DEPTH_PROFILE_SQL = "WITH" + VALID_BOOKS_SQL + f""",
levels AS (
  SELECT symbol, 'bid' AS side, generate_subscripts(bids, 1) AS level, {duck_double('unnest(bids).quantity')} AS q
  FROM valid_books
  UNION ALL
  SELECT symbol, 'ask', generate_subscripts(asks, 1), {duck_double('unnest(asks).quantity')} FROM valid_books)
SELECT symbol, side, CAST(level AS INTEGER) AS level, count(*) AS books, avg(q) AS mean_quantity
FROM levels WHERE NOT isnan(q) AND NOT isinf(q) GROUP BY ALL
"""

ORDER_FLOW_IMBALANCE_SQL = "WITH" + VALID_BOOKS_SQL + f""",
tops AS (
  SELECT log_offset, symbol, event_time, {duck_double('bids[1].price')} AS bp, {duck_double('bids[1].quantity')} AS bq,
         {duck_double('asks[1].price')} AS ap, {duck_double('asks[1].quantity')} AS aq
  FROM valid_books WHERE len(bids) > 0 AND len(asks) > 0),
pairs AS (
  SELECT *, lag(bp) OVER w AS pbp, lag(bq) OVER w AS pbq, lag(ap) OVER w AS pap, lag(aq) OVER w AS paq
  FROM tops WINDOW w AS (PARTITION BY symbol ORDER BY log_offset))
SELECT symbol, event_time - (event_time % 1000 + 1000) % 1000 AS window_start,
       sum((CASE WHEN bp >= pbp THEN 1.0 ELSE 0.0 END) * bq - (CASE WHEN bp <= pbp THEN 1.0 ELSE 0.0 END) * pbq
           - (CASE WHEN ap <= pap THEN 1.0 ELSE 0.0 END) * aq + (CASE WHEN ap >= pap THEN 1.0 ELSE 0.0 END) * paq) AS ofi,
       CAST(count(*) AS INTEGER) AS pairs
FROM pairs WHERE pbp IS NOT NULL GROUP BY ALL
"""

EXPIRE_LATEST_SQL = """
WITH hashes AS (
  SELECT substr(store_key, 18) AS symbol,
         max(value) FILTER (WHERE field = 'imbalance') AS imbalance,
         max(value) FILTER (WHERE field = 'weighted_bids') AS weighted_bids,
         max(value) FILTER (WHERE field = 'weighted_asks') AS weighted_asks,
         max(value) FILTER (WHERE field = 'window_start') AS window_start,
         max(value) FILTER (WHERE field = 'window_end') AS window_end
  FROM latest_dump WHERE starts_with(store_key, 'imbalance:detail:') AND field IS NOT NULL GROUP BY 1)
SELECT * FROM hashes
WHERE regexp_full_match(window_end, '-?[0-9]+') AND TRY_CAST(window_end AS BIGINT) > 1791198000000 - 3600 * 1000
"""

HISTORY_DEDUP_SQL = "WITH" + HISTORY_ROWS_SQL + """,
combos AS (
  SELECT symbol, window_start, window_end, imbalance, weighted_bids, weighted_asks, count(*) AS copies,
         min(dt_hour) AS first_dt_hour, max(dt_hour) AS last_dt_hour
  FROM history WHERE symbol IS NOT NULL AND window_start IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY symbol, window_start) > 1 AS conflicting FROM combos
"""

HISTORY_FOLDER_MISMATCH_SQL = "WITH" + HISTORY_ROWS_SQL + f"""
SELECT symbol, window_start, dt_hour, {_HOUR.format(ms='window_start')} AS window_hour,
       CAST(CASE WHEN try_strptime(dt_hour, '%Y-%m-%d--%H') IS NOT NULL
                 THEN (epoch(try_strptime(dt_hour, '%Y-%m-%d--%H')) - (window_start // 3600000) * 3600) / 3600
            END AS INTEGER) AS offset_hours
FROM history WHERE window_start IS NOT NULL AND dt_hour <> {_HOUR.format(ms='window_start')}
"""

CROSSED_BOOKS_SQL = "WITH" + BOOK_EVENTS_BODY + f"""
SELECT arrival_seq, symbol, session_id, event_time, {duck_double('bids[1].price')} AS best_bid,
       {duck_double('asks[1].price')} AS best_ask
FROM books
WHERE {duck_double('bids[1].price')} IS NOT NULL AND {duck_double('asks[1].price')} IS NOT NULL
  AND {duck_double('bids[1].price')} >= {duck_double('asks[1].price')}
"""

BOOK_AS_OF_SQL = "WITH" + BOOK_EVENTS_BODY + """
SELECT symbol, arg_max(event_time, (event_time, arrival_seq)) AS event_time,
       arg_max(last_update_id, (event_time, arrival_seq)) AS last_update_id,
       arg_max(arrival_seq, (event_time, arrival_seq)) AS arrival_seq,
       arg_max(bids, (event_time, arrival_seq)) AS bids, arg_max(asks, (event_time, arrival_seq)) AS asks
FROM books WHERE event_time <= 1791194400000 GROUP BY symbol
"""

FEED_IMBALANCE_BACKFILL_SQL = "WITH" + BOOK_EVENTS_BODY + f""",
valid AS (
  SELECT * FROM books
  WHERE list_bool_and(list_prepend(true, list_transform(bids, lambda l: {duck_valid('l.price')} AND {duck_valid('l.quantity')})))
    AND list_bool_and(list_prepend(true, list_transform(asks, lambda l: {duck_valid('l.price')} AND {duck_valid('l.quantity')})))),
weighted AS (
  SELECT symbol, arrival_seq, last_update_id, event_time - (event_time % 1000 + 1000) % 1000 AS window_start,
         list_reduce(list_prepend(0::DOUBLE, list_transform(list_transform(bids[1:10], lambda l: {duck_double('l.quantity')}),
           lambda x, i: x * (1::DOUBLE - (i - 1) * 0.1::DOUBLE))), lambda a, b: a + b) AS weighted_bids,
         list_reduce(list_prepend(0::DOUBLE, list_transform(list_transform(asks[1:10], lambda l: {duck_double('l.quantity')}),
           lambda x, i: x * (1::DOUBLE - (i - 1) * 0.1::DOUBLE))), lambda a, b: a + b) AS weighted_asks
  FROM valid),
winners AS (SELECT *, row_number() OVER (PARTITION BY symbol, window_start
                                         ORDER BY last_update_id DESC, arrival_seq) AS rn FROM weighted)
SELECT symbol, window_start, window_start + 1000 AS window_end,
       {duck_imbalance('weighted_bids', 'weighted_asks')} AS imbalance, weighted_bids, weighted_asks
FROM winners WHERE rn = 1
"""

READ_BOOK_LOG_SQL = """
SELECT DISTINCT ON (log_offset) log_offset, log_partition, symbol, event_time, last_update_id, bids, asks
FROM book_log ORDER BY log_offset
"""

WRITE_HISTORY_PARQUET_SQL = "WITH" + HISTORY_ROWS_SQL + f""",
complete AS (SELECT * FROM history WHERE symbol IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
             AND imbalance IS NOT NULL AND weighted_bids IS NOT NULL AND weighted_asks IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol, window_start
                                        ORDER BY dt_hour DESC, file_name DESC, line_no DESC) AS rn FROM complete)
SELECT symbol, window_start, window_end, imbalance, weighted_bids, weighted_asks,
       {_HOUR.format(ms='window_start')} AS dt_hour
FROM ranked WHERE rn = 1
"""

SNAPSHOT_CHECKS_SQL = f"""
WITH s AS (SELECT DISTINCT ON (session_id) * FROM depth_snapshots ORDER BY session_id),
v AS (
  SELECT *, list_transform(list_filter(bids, lambda l: {duck_valid('l.price')}), lambda l: {duck_double('l.price')}) AS bp,
            list_transform(list_filter(asks, lambda l: {duck_valid('l.price')}), lambda l: {duck_double('l.price')}) AS ap
  FROM s)
SELECT session_id, symbol,
       CAST(len(bids) - len(list_distinct(list_transform(bids, lambda l: l.price)))
            + len(asks) - len(list_distinct(list_transform(asks, lambda l: l.price))) AS INTEGER) AS repeated_prices,
       CAST(len(list_filter(bids, lambda l: {duck_double('l.quantity')} = 0))
            + len(list_filter(asks, lambda l: {duck_double('l.quantity')} = 0)) AS INTEGER) AS zero_levels,
       CAST(len(list_filter(bids, lambda l: NOT ({duck_valid('l.price')} AND {duck_valid('l.quantity')})))
            + len(list_filter(asks, lambda l: NOT ({duck_valid('l.price')} AND {duck_valid('l.quantity')}))) AS INTEGER)
         AS bad_numbers,
       list_bool_and(list_prepend(true, list_transform(range(1, len(bp)), lambda i: bp[i] >= bp[i + 1]))) AS bids_sorted,
       list_bool_and(list_prepend(true, list_transform(range(1, len(ap)), lambda i: ap[i] <= ap[i + 1]))) AS asks_sorted,
       len(bids) = 0 OR len(asks) = 0 AS empty_side,
       coalesce({duck_double('bids[1].price')} >= {duck_double('asks[1].price')}
                AND NOT isnan({duck_double('bids[1].price')}) AND NOT isnan({duck_double('asks[1].price')}), false) AS crossed
FROM v
"""

FEED_QUALITY_HOURLY_SQL = "WITH" + SEQUENCED_SQL + f""",
stored AS (SELECT symbol, {_HOUR.format(ms='event_time')} AS hour, count(*) AS rows FROM depth_diffs GROUP BY ALL),
entries AS (
  SELECT arrival_seq, unnest(list_concat(bids, asks)).quantity AS q FROM seq),
per_diff AS (
  SELECT arrival_seq, count(*) FILTER (WHERE NOT {duck_valid('q')}) AS odd,
         count(*) FILTER (WHERE {duck_double('q')} = 0 AND q <> '0.00000000') AS soft
  FROM entries GROUP BY arrival_seq),
per_status AS (
  SELECT symbol, {_HOUR.format(ms='event_time')} AS hour, count(*) AS diffs,
         count(*) FILTER (WHERE status = 'applied') AS applied, count(*) FILTER (WHERE status = 'stale') AS stale,
         count(*) FILTER (WHERE status = 'gap') AS gap, count(*) FILTER (WHERE status = 'discarded') AS discarded,
         count(*) FILTER (WHERE status = 'no_snapshot') AS no_snapshot,
         CAST(coalesce(sum(odd), 0) AS BIGINT) AS odd_quantities, CAST(coalesce(sum(soft), 0) AS BIGINT) AS soft_zeros
  FROM seq LEFT JOIN per_diff USING (arrival_seq) GROUP BY ALL)
SELECT symbol, hour, rows, diffs, rows - diffs AS landing_repeats, applied, stale, gap, discarded, no_snapshot,
       odd_quantities, soft_zeros
FROM stored JOIN per_status USING (symbol, hour)
"""
