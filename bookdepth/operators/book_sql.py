"""Reference SQL (DuckDB) for book reconstruction, stated relationally.

The book after a diff is every level version valid at that diff's position:
a version starts at an entry and lasts until the next entry of the same
(session, side, price).
"""

from bookdepth.functions.reference_sql import duck_double
from bookdepth.operators.sequencing_sql import SEQUENCED_SQL

ENTRIES_SQL = SEQUENCED_SQL + """,
snap AS (SELECT DISTINCT ON (session_id) * FROM depth_snapshots ORDER BY session_id),
snap_entries AS (
  SELECT session_id, 'bid' AS side, u.l.price AS price, u.l.quantity AS quantity, u.i AS idx
  FROM (SELECT session_id, unnest(bids) AS l, generate_subscripts(bids, 1) AS i FROM snap) u
  UNION ALL
  SELECT session_id, 'ask', u.l.price, u.l.quantity, u.i
  FROM (SELECT session_id, unnest(asks) AS l, generate_subscripts(asks, 1) AS i FROM snap) u),
seeds AS (
  SELECT session_id, side, price, arg_max(quantity, idx) AS quantity FROM snap_entries GROUP BY ALL),
diff_entries AS (
  SELECT session_id, position, arrival_seq, 'bid' AS side, u.l.price AS price, u.l.quantity AS quantity, u.i AS idx
  FROM (SELECT session_id, position, arrival_seq, unnest(bids) AS l, generate_subscripts(bids, 1) AS i
        FROM seq WHERE status = 'applied') u
  UNION ALL
  SELECT session_id, position, arrival_seq, 'ask', u.l.price, u.l.quantity, u.i
  FROM (SELECT session_id, position, arrival_seq, unnest(asks) AS l, generate_subscripts(asks, 1) AS i
        FROM seq WHERE status = 'applied') u),
entries AS (
  SELECT session_id, side, price, quantity, -1 AS position, 0 AS idx, -1 AS arrival_seq, false AS is_delete
  FROM seeds
  UNION ALL
  SELECT session_id, side, price, quantity, position, idx, arrival_seq, quantity = '0.00000000'
  FROM diff_entries)"""

SEED_LEVELS_SQL = "WITH" + ENTRIES_SQL + """
SELECT session_id, side, price, quantity FROM seeds
"""

BOOK_LEVELS_SQL = "WITH" + ENTRIES_SQL + """
SELECT session_id, side, price, arg_max(quantity, (position, idx)) AS quantity
FROM entries GROUP BY ALL
HAVING NOT arg_max(is_delete, (position, idx))
"""


def _order(side: str, price: str) -> str:
    num = duck_double(price)
    return (f"({num}) IS NULL, CASE WHEN isnan({num}) THEN (CASE WHEN {side} = 'bid' THEN 0 ELSE 2 END) ELSE 1 END, "
            f"CASE WHEN isnan({num}) THEN 0.0 WHEN {side} = 'bid' THEN -({num}) ELSE {num} END, {price}")


TOP_LEVELS_SQL = "WITH" + ENTRIES_SQL + f""",
final AS ({BOOK_LEVELS_SQL.strip().replace(chr(10), ' ')})
SELECT session_id, side, CAST(rank AS INTEGER) AS rank, price, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id, side ORDER BY {_order('side', 'price')}) AS rank
  FROM final) WHERE rank <= 20
"""

BOOK_EVENTS_BODY = ENTRIES_SQL + f""",
versions AS (
  SELECT *, lead(position) OVER (PARTITION BY session_id, side, price ORDER BY position, idx) AS next_pos
  FROM entries),
published AS (
  SELECT * FROM seq WHERE snapshot_id IS NOT NULL AND NOT warmup AND status IN ('applied', 'stale')),
alive AS (
  SELECT p.arrival_seq, v.side, v.price, v.quantity
  FROM published p JOIN versions v
    ON v.session_id = p.session_id AND v.position <= p.position
   AND (v.next_pos IS NULL OR v.next_pos > p.position)
  WHERE NOT v.is_delete),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY arrival_seq, side ORDER BY {_order('side', 'price')}) AS rk
  FROM alive),
sides AS (
  SELECT arrival_seq,
         list({{'price': price, 'quantity': quantity}} ORDER BY rk) FILTER (WHERE side = 'bid') AS bids,
         list({{'price': price, 'quantity': quantity}} ORDER BY rk) FILTER (WHERE side = 'ask') AS asks
  FROM ranked WHERE rk <= 20 GROUP BY arrival_seq),
books AS (
  SELECT p.symbol, p.event_time,
         CASE WHEN p.status = 'applied' THEN p.final_update_id ELSE p.last_before END AS last_update_id,
         coalesce(s.bids, []) AS bids, coalesce(s.asks, []) AS asks, p.arrival_seq, p.session_id
  FROM published p LEFT JOIN sides s USING (arrival_seq))"""

BOOK_EVENTS_SQL = "WITH" + BOOK_EVENTS_BODY + """
SELECT symbol, event_time, last_update_id, bids, asks, arrival_seq FROM books
"""

BEST_QUOTES_SQL = "WITH" + BOOK_EVENTS_BODY + """
SELECT arrival_seq, symbol, event_time, last_update_id, bids[1].price AS best_bid, asks[1].price AS best_ask,
       bids[1:3] AS top3_bids, asks[1:3] AS top3_asks
FROM books
"""
