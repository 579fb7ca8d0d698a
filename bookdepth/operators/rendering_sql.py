"""Reference SQL (DuckDB) for rendered texts and the latest-value store.

``duck_fixed`` restates Java's ``%.Nf``: half-up rounding of the shortest
decimal text of the double, ``NaN`` / ``Infinity`` spelled out, and the sign
kept on values that round to zero.
"""

from bookdepth.functions.reference_sql import duck_double, duck_valid
from bookdepth.operators.eventtime_sql import CLOSED_IMBALANCE_SQL
from bookdepth.operators.imbalance_sql import WINDOWED_IMBALANCE_SQL


def duck_fixed(x: str, places: int) -> str:
    rounded = f"CAST(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(38, {places}))"
    return (f"(CASE WHEN isnan({x}) THEN 'NaN' WHEN {x} = 'inf'::DOUBLE THEN 'Infinity' "
            f"WHEN {x} = '-inf'::DOUBLE THEN '-Infinity' "
            f"ELSE (CASE WHEN signbit({x}) AND {rounded} = 0 THEN '-' ELSE '' END) || CAST({rounded} AS VARCHAR) END)")


def _csv(src: str) -> str:
    return (f"symbol || ',' || window_start || ',' || window_end || ',' || {duck_fixed('imbalance', 6)} || ',' || "
            f"{duck_fixed('weighted_bids', 4)} || ',' || {duck_fixed('weighted_asks', 4)}")


CSV_LINES_SQL = f"""
WITH result AS ({WINDOWED_IMBALANCE_SQL})
SELECT symbol, window_start, {_csv('result')} AS line FROM result
"""

WRITE_CONSOLE_SQL = f"""
WITH result AS ({CLOSED_IMBALANCE_SQL})
SELECT symbol, window_start,
       '[' || symbol || '] window=' || window_start || '~' || window_end || ' | imbalance=' ||
       {duck_fixed('imbalance', 4)} || ' (bids=' || {duck_fixed('weighted_bids', 2)} || ', asks=' ||
       {duck_fixed('weighted_asks', 2)} || ')' AS line
FROM result
"""

UPSERT_LATEST_BODY = f"""
result AS ({CLOSED_IMBALANCE_SQL}),
fresh AS (
  SELECT symbol, {duck_fixed('imbalance', 6)} AS imbalance, {duck_fixed('weighted_bids', 4)} AS weighted_bids,
         {duck_fixed('weighted_asks', 4)} AS weighted_asks, CAST(window_start AS VARCHAR) AS window_start,
         CAST(window_end AS VARCHAR) AS window_end, 1 AS new FROM result),
stored AS (
  SELECT substr(store_key, 18) AS symbol,
         max(value) FILTER (WHERE field = 'imbalance') AS imbalance,
         max(value) FILTER (WHERE field = 'weighted_bids') AS weighted_bids,
         max(value) FILTER (WHERE field = 'weighted_asks') AS weighted_asks,
         max(value) FILTER (WHERE field = 'window_start') AS window_start,
         max(value) FILTER (WHERE field = 'window_end') AS window_end, 0 AS new
  FROM latest_dump WHERE starts_with(store_key, 'imbalance:detail:') AND field IS NOT NULL GROUP BY 1),
both_sides AS (SELECT * FROM fresh UNION ALL SELECT * FROM stored),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY
           CASE WHEN regexp_full_match(window_end, '-?[0-9]+') THEN TRY_CAST(window_end AS BIGINT) END DESC NULLS LAST,
           new DESC) AS rn
  FROM both_sides),
latest AS (SELECT symbol, imbalance, weighted_bids, weighted_asks, window_start, window_end FROM ranked WHERE rn = 1)"""

UPSERT_LATEST_SQL = "WITH" + UPSERT_LATEST_BODY + """
SELECT * FROM latest
"""

LATEST_KEY_VALUES_SQL = "WITH" + UPSERT_LATEST_BODY + """,
entries AS (
  SELECT 'imbalance:' || symbol AS store_key, NULL AS field, imbalance AS value FROM latest
  UNION ALL
  SELECT 'imbalance:detail:' || symbol, f.field, f.value
  FROM latest, unnest([{'field': 'imbalance', 'value': imbalance}, {'field': 'weighted_bids', 'value': weighted_bids},
                       {'field': 'weighted_asks', 'value': weighted_asks}, {'field': 'window_start', 'value': window_start},
                       {'field': 'window_end', 'value': window_end}]) AS t(f))
SELECT store_key, field, value FROM entries WHERE value IS NOT NULL
"""

_PARSE = f"""
parsed AS (
  SELECT log_offset, symbol, event_time, last_update_id,
         list_transform(bids, lambda l: {{'price': {duck_double('l.price')}, 'quantity': {duck_double('l.quantity')}}}) AS bids,
         list_transform(asks, lambda l: {{'price': {duck_double('l.price')}, 'quantity': {duck_double('l.quantity')}}}) AS asks,
         list_bool_and(list_prepend(true, list_transform(bids, lambda l: {duck_valid('l.price')} AND {duck_valid('l.quantity')})))
         AND list_bool_and(list_prepend(true, list_transform(asks, lambda l: {duck_valid('l.price')} AND {duck_valid('l.quantity')})))
           AS valid
  FROM (SELECT DISTINCT ON (log_offset) * FROM book_log ORDER BY log_offset))"""

PARSE_BOOKS_SQL = "WITH" + _PARSE + """
SELECT * FROM parsed
"""

DROP_MALFORMED_SQL = "WITH" + _PARSE + """
SELECT log_offset, symbol, event_time, last_update_id, bids, asks FROM parsed WHERE valid
"""

WRITE_HISTORY_CSV_SQL = f"""
WITH result AS ({CLOSED_IMBALANCE_SQL})
SELECT strftime(make_timestamp(window_start * 1000), '%Y-%m-%d--%H') AS dt_hour, {_csv('result')} AS line FROM result
"""
