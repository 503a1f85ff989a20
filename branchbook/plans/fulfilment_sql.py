"""Reference SQL (DuckDB dialect) stating what the fulfilment reports return."""

from branchbook.plans import pricing_sql
from branchbook.plans.sales_sql import ORDER_TS

_BASE = """
wanted AS (SELECT DISTINCT ON (order_no, line_no) * FROM order_lines WHERE qty_open > 0),
stock AS (
  SELECT item_id, location_id, greatest(SUM(COALESCE(qty_on_hand - qty_allocated - qty_backordered, 0)), 0) AS free
  FROM inv_loc GROUP BY ALL)"""

ORDER_FILL_PLAN_SQL = f"""
WITH {_BASE},
queued AS (
  SELECT w.*, COALESCE(free, 0) AS free, COALESCE(SUM(qty_open) OVER (
    PARTITION BY w.item_id, w.location_id ORDER BY {ORDER_TS} NULLS LAST, order_no, line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM wanted w LEFT JOIN stock s ON s.item_id = w.item_id AND s.location_id = w.location_id),
filled AS (SELECT *, least(qty_open, greatest(free - before, 0)) AS f FROM queued)
SELECT order_no, line_no, location_id, item_id, qty_open, CAST(f AS DECIMAL(19,4)) AS qty_filled,
  CAST(qty_open - f AS DECIMAL(19,4)) AS qty_short FROM filled"""

TRANSFER_PROPOSAL_SQL = f"""
WITH {_BASE},
demand AS (SELECT item_id, location_id, SUM(qty_open) AS demand FROM wanted GROUP BY ALL),
gap AS (
  SELECT item_id, location_id, COALESCE(free, 0) - COALESCE(demand, 0) AS gap
  FROM demand FULL JOIN stock USING (item_id, location_id)),
laid AS (
  SELECT *, SUM(abs(gap)) OVER (PARTITION BY item_id, gap > 0 ORDER BY abs(gap) DESC, location_id
    ROWS UNBOUNDED PRECEDING) AS upto FROM gap WHERE gap <> 0)
SELECT s.item_id, s.location_id AS from_location_id, l.location_id AS to_location_id,
  CAST(least(s.upto, l.upto) - greatest(s.upto - s.gap, l.upto + l.gap) AS DECIMAL(29,4)) AS quantity
FROM laid s JOIN laid l ON s.item_id = l.item_id AND s.gap > 0 AND l.gap < 0
WHERE least(s.upto, l.upto) > greatest(s.upto - s.gap, l.upto + l.gap)"""

ORDERS_HELD_BY_TRANSFERS_SQL = """
WITH late AS (
  SELECT DISTINCT transfer_no, CAST(transfer_date AS DATE) AS day FROM transfer_hdr
  WHERE delete_flag <> 'Y' AND complete_flag <> 'Y' AND shipped_flag = 'Y'
    AND date_diff('day', CAST(transfer_date AS DATE), DATE '2025-01-08') >= 7),
held AS (
  SELECT order_number, COUNT(DISTINCT transfer_no) AS transfer_count, MIN(day) AS since
  FROM late JOIN transfer_order_link ON po_no = transfer_no GROUP BY ALL)
SELECT order_no, location_id, customer_id, transfer_count,
  CAST(date_diff('day', since, DATE '2025-01-08') AS INTEGER) AS days_waiting,
  CAST(COALESCE(SUM(open_value), 0) AS DECIMAL(29,4)) AS open_value
FROM order_lines JOIN held ON order_number = CAST(order_no AS VARCHAR)
GROUP BY order_no, location_id, customer_id, transfer_count, since"""

OFFER_QUOTE_LEADS_SQL = f"""
WITH offers AS (SELECT * FROM ({pricing_sql.STOCK_OFFER_LIST_SQL}) WHERE qty_available > 0 AND offer_price IS NOT NULL),
items AS (
  SELECT item_id, MIN(offer_price) AS lowest_offer_price, COUNT(DISTINCT location_name) AS location_count
  FROM offers GROUP BY ALL),
lines AS (
  SELECT DISTINCT ON (order_no, line_no) * FROM quote_lines
  WHERE location_id BETWEEN 10001 AND 10015 AND open_value > 0)
SELECT order_no, line_no, location_id, customer_id, created_by, l.item_id, qty_ordered, unit_price,
  lowest_offer_price, location_count,
  EXISTS (SELECT 1 FROM offers o JOIN address a ON a.name = o.location_name
          WHERE o.item_id = l.item_id AND a.id = l.location_id) AS at_own_branch
FROM lines l JOIN items i ON i.item_id = l.item_id"""
