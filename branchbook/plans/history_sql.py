"""Reference SQL (DuckDB dialect) stating what the comparisons of weekly runs return."""

STOCK_PRICE_DRIFT_SQL = """
WITH runs AS (SELECT DISTINCT as_of, dense_rank() OVER (ORDER BY as_of DESC) AS place FROM offer_history),
prices AS (
  SELECT item_id, place, MAX(CASE WHEN NOT isnan(offer_price) THEN offer_price END) AS price
  FROM offer_history JOIN runs USING (as_of) WHERE place <= 2 GROUP BY ALL),
now AS (SELECT * FROM prices WHERE place = 1), old AS (SELECT * FROM prices WHERE place = 2)
SELECT COALESCE(now.item_id, old.item_id) AS item_id, now.price AS current_price, old.price AS previous_price,
  now.price - old.price AS price_change,
  CASE WHEN old.price <> 0 THEN (now.price - old.price) / old.price END AS change_ratio,
  CASE WHEN old.place IS NULL THEN 'added' WHEN now.place IS NULL THEN 'dropped' ELSE 'both' END AS listing
FROM now FULL JOIN old ON now.item_id = old.item_id"""

ORDER_BOOK_BRIDGE_SQL = """
WITH runs AS (SELECT as_of, lead(as_of) OVER (ORDER BY as_of) AS after FROM (SELECT DISTINCT as_of FROM order_history)),
old AS (SELECT after AS as_of, location_id, order_no, open_value AS a FROM order_history JOIN runs USING (as_of) WHERE after IS NOT NULL),
cur AS (
  SELECT as_of, location_id, order_no, open_value AS b FROM order_history
  WHERE as_of > (SELECT MIN(as_of) FROM order_history)),
pairs AS (SELECT * FROM old FULL JOIN cur USING (as_of, location_id, order_no))
SELECT as_of, location_id,
  CAST(COALESCE(SUM(a), 0) AS BIGINT) AS opening_value,
  CAST(COALESCE(SUM(b) FILTER (a IS NULL), 0) AS BIGINT) AS new_value,
  CAST(COALESCE(SUM(b - a) FILTER (b > a), 0) AS BIGINT) AS increased_value,
  CAST(COALESCE(SUM(b - a) FILTER (b < a), 0) AS BIGINT) AS reduced_value,
  CAST(COALESCE(-SUM(a) FILTER (b IS NULL), 0) AS BIGINT) AS closed_value,
  CAST(COALESCE(SUM(b), 0) AS BIGINT) AS closing_value,
  COUNT(*) FILTER (a IS NULL) AS new_orders, COUNT(*) FILTER (b IS NULL) AS closed_orders
FROM pairs GROUP BY ALL"""

ORDER_RETENTION_SQL = """
WITH runs AS (SELECT DISTINCT as_of FROM order_history),
book AS (SELECT DISTINCT as_of, location_id, order_no, order_date, open_value FROM order_history),
seen AS (
  SELECT a.location_id, floor(epoch(a.as_of - a.order_date) / 86400) AS age, a.open_value AS then_value, COALESCE(b.open_value, 0) AS kept
  FROM book a LEFT JOIN book b ON b.as_of = a.as_of + INTERVAL 7 DAYS AND a.location_id = b.location_id AND a.order_no = b.order_no
  WHERE a.as_of + INTERVAL 7 DAYS IN (SELECT as_of FROM runs)),
aged AS (
  SELECT *, CASE WHEN age <= 30 THEN 1 WHEN age <= 60 THEN 2 WHEN age <= 90 THEN 3 WHEN age <= 180 THEN 4 ELSE 5 END AS bucket_order
  FROM seen WHERE age > 0)
SELECT location_id, ['0-30', '30-60', '60-90', '90-180', '180+'][bucket_order] AS age_bucket, bucket_order,
  COUNT(*) AS observed_orders, CAST(SUM(then_value) AS BIGINT) AS opening_value, CAST(SUM(kept) AS BIGINT) AS kept_value,
  CASE WHEN SUM(then_value) > 0 THEN CAST(SUM(kept) AS DOUBLE) / SUM(then_value) END AS retention
FROM aged GROUP BY location_id, bucket_order"""

QUOTE_PRICE_AT_DATE_SQL = """
WITH lines AS (SELECT DISTINCT order_no, line_no, location_id, item_id, order_date, unit_price FROM quote_lines),
offers AS (
  SELECT item_id, as_of, MIN(offer_price) AS offer_price FROM offer_history
  WHERE offer_price IS NOT NULL AND NOT isnan(offer_price) GROUP BY ALL)
SELECT order_no, line_no, location_id, lines.item_id, order_date, unit_price, offer_price, offers.as_of AS offer_as_of,
  COALESCE(offers.as_of = (SELECT MAX(as_of) FROM offer_history h WHERE h.as_of <= order_date), FALSE) AS in_force
FROM lines ASOF LEFT JOIN offers ON lines.item_id = offers.item_id AND lines.order_date >= offers.as_of"""
