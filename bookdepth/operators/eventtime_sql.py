"""Reference SQL (DuckDB) for event time and lateness, with one global window."""

from bookdepth.functions.reference_sql import duck_imbalance
from bookdepth.operators.imbalance_sql import WEIGHTED_BOOKS_SQL

TIMED_SQL = WEIGHTED_BOOKS_SQL + """,
timed AS (
  SELECT *, window_start + 1000 AS window_end,
         max(event_time) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM weighted_books),
flagged AS (SELECT *, coalesce(window_end <= max_before - 2000, false) AS late FROM timed)"""

WITH_EVENT_TIME_SQL = "WITH" + TIMED_SQL + """
SELECT log_offset, symbol, make_timestamp(event_time * 1000) AS event_ts, max_before, max_before - 2001 AS watermark
FROM flagged
"""

LATE_EVENTS_SQL = "WITH" + TIMED_SQL + """
SELECT log_offset, symbol, event_time, window_start, max_before, max_before - event_time AS lateness_ms
FROM flagged WHERE late
"""

TUMBLING_WINDOWS_SQL = "WITH" + TIMED_SQL + """,
running AS (SELECT log_offset, max(event_time) OVER (ORDER BY log_offset) AS m FROM flagged)
SELECT symbol, window_start, window_end, CAST(count(*) AS INTEGER) AS events,
       (SELECT min(log_offset) FROM running r WHERE r.m >= w.window_end + 2000) AS close_offset
FROM flagged w WHERE NOT late GROUP BY symbol, window_start, window_end
"""

LATE_EVENT_REPORT_SQL = "WITH" + TIMED_SQL + """
SELECT symbol, strftime(make_timestamp(event_time * 1000), '%Y-%m-%d--%H') AS hour,
       count(*) AS events, count(*) FILTER (WHERE late) AS late,
       count(*) FILTER (WHERE late) / count(*) AS late_share,
       max(max_before - event_time) FILTER (WHERE late) AS max_lateness_ms
FROM flagged GROUP BY ALL
"""

CLOSED_IMBALANCE_SQL = "WITH" + TIMED_SQL + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY last_update_id DESC, log_offset) AS rn
  FROM flagged WHERE NOT late)
SELECT symbol, window_start, window_end, {duck_imbalance('weighted_bids', 'weighted_asks')} AS imbalance,
       weighted_bids, weighted_asks
FROM ranked WHERE rn = 1 AND window_end <= (SELECT max(event_time) FROM weighted_books) - 2000
"""
