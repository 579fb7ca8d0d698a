"""Reference SQL (DuckDB, tables as views) for the book-log metric operators."""

from bookdepth.functions.reference_sql import duck_imbalance, duck_side_valid, duck_weighted

VALID_BOOKS_SQL = f"""
valid_books AS (
  SELECT * FROM (SELECT DISTINCT ON (log_offset) * FROM book_log ORDER BY log_offset)
  WHERE {duck_side_valid('bids')} AND {duck_side_valid('asks')}
)"""

WEIGHTED_BOOKS_SQL = VALID_BOOKS_SQL + f""",
weighted_books AS (
  SELECT log_offset, symbol, event_time, last_update_id,
         event_time - (event_time % 1000 + 1000) % 1000 AS window_start,
         {duck_weighted('bids')} AS weighted_bids,
         {duck_weighted('asks')} AS weighted_asks
  FROM valid_books
)"""

WINDOWED_IMBALANCE_SQL = "WITH" + WEIGHTED_BOOKS_SQL + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, window_start
                               ORDER BY last_update_id DESC, log_offset ASC) AS rn
  FROM weighted_books
)
SELECT symbol, window_start, window_start + 1000 AS window_end,
       {duck_imbalance('weighted_bids', 'weighted_asks')} AS imbalance,
       weighted_bids, weighted_asks
FROM ranked WHERE rn = 1
"""

LATEST_BOOK_PER_WINDOW_SQL = "WITH" + WEIGHTED_BOOKS_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, window_start
                               ORDER BY last_update_id DESC, log_offset ASC) AS rn,
         count(*) OVER (PARTITION BY symbol, window_start) AS events
  FROM weighted_books
)
SELECT symbol, window_start, window_start + 1000 AS window_end, log_offset AS winner_offset,
       last_update_id, event_time, CAST(events AS INTEGER) AS events
FROM ranked WHERE rn = 1
"""

WEIGHTED_DEPTH_SQL = "WITH" + WEIGHTED_BOOKS_SQL + """
SELECT log_offset, symbol, weighted_bids, weighted_asks FROM weighted_books
"""

IMBALANCE_RATIO_SQL = "WITH" + WEIGHTED_BOOKS_SQL + f"""
SELECT log_offset, symbol, {duck_imbalance('weighted_bids', 'weighted_asks')} AS imbalance FROM weighted_books
"""
