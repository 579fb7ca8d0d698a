"""Reference SQL (DuckDB) for diff sequencing, stated with one plain window per session."""

SEQUENCED_SQL = """
d AS (SELECT DISTINCT ON (arrival_seq) * FROM depth_diffs ORDER BY arrival_seq),
s AS (SELECT session_id, any_value(last_update_id) AS snapshot_id FROM depth_snapshots GROUP BY 1),
r AS (
  SELECT d.*, s.snapshot_id,
         row_number() OVER w - 1 AS position,
         greatest(s.snapshot_id,
                  max(final_update_id) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS m
  FROM d LEFT JOIN s USING (session_id)
  WINDOW w AS (PARTITION BY session_id ORDER BY arrival_seq)),
q AS (
  SELECT *, CASE WHEN final_update_id <= m THEN 'stale'
                 WHEN first_update_id > m + 1 THEN 'gap' ELSE 'applied' END AS raw
  FROM r),
g AS (
  SELECT session_id, min(position) AS gp, arg_min(m, position) AS gl
  FROM q WHERE raw = 'gap' AND snapshot_id IS NOT NULL GROUP BY 1),
seq AS (
  SELECT q.*,
         CASE WHEN snapshot_id IS NULL THEN 'no_snapshot'
              WHEN position > gp THEN 'discarded' ELSE raw END AS status,
         CASE WHEN snapshot_id IS NULL THEN NULL
              WHEN position > gp THEN gl ELSE m END AS last_before,
         position < 10 AS warmup
  FROM q LEFT JOIN g USING (session_id))"""

CLASSIFY_DIFFS_SQL = "WITH" + SEQUENCED_SQL + """
SELECT arrival_seq, symbol, session_id, CAST(position AS INTEGER) AS position, status, last_before, warmup
FROM seq
"""

SEQUENCE_GAPS_SQL = "WITH" + SEQUENCED_SQL + """
SELECT session_id, symbol, arrival_seq, event_time, last_before + 1 AS expected_id,
       first_update_id AS got_id, warmup AS during_warmup
FROM seq WHERE status = 'gap'
"""

ALIGN_WARMUP_SQL = "WITH" + SEQUENCED_SQL + """
SELECT session_id, any_value(symbol) AS symbol, max(snapshot_id) AS snapshot_id,
       CAST(count(*) FILTER (WHERE warmup) AS INTEGER) AS warmup_diffs,
       CAST(count(*) FILTER (WHERE warmup AND status = 'stale') AS INTEGER) AS warmup_stale,
       CAST(count(*) FILTER (WHERE warmup AND status = 'applied') AS INTEGER) AS warmup_applied,
       bool_or(warmup AND status = 'gap') AS warmup_gap,
       max(snapshot_id) IS NOT NULL AND NOT bool_or(warmup AND status = 'gap') AS ready,
       min(arrival_seq) FILTER (WHERE position = 10) AS first_live_seq
FROM seq GROUP BY session_id
"""

SYNC_SESSIONS_SQL = "WITH" + SEQUENCED_SQL + """
SELECT session_id, any_value(symbol) AS symbol, bool_or(snapshot_id IS NOT NULL) AS has_snapshot,
       CAST(count(*) AS INTEGER) AS diffs,
       CAST(count(*) FILTER (WHERE status = 'applied') AS INTEGER) AS applied,
       CAST(count(*) FILTER (WHERE status = 'stale') AS INTEGER) AS stale,
       CAST(count(*) FILTER (WHERE status = 'gap') AS INTEGER) AS gap,
       CAST(count(*) FILTER (WHERE status = 'discarded') AS INTEGER) AS discarded,
       CAST(count(*) FILTER (WHERE NOT warmup AND status IN ('applied', 'stale')) AS INTEGER) AS published,
       min(arrival_seq) FILTER (WHERE status = 'gap') AS first_gap_seq,
       bool_or(warmup AND status = 'gap') AS warmup_gap,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM seq GROUP BY session_id
"""
