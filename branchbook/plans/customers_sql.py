"""Reference SQL (DuckDB dialect) stating what the customer reports return."""

ITEMS_QUOTED_TOGETHER_SQL = """
WITH sets AS (SELECT DISTINCT order_no, item_id FROM quote_lines),
quotes AS (SELECT item_id, COUNT(*) AS n FROM sets GROUP BY ALL),
pairs AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, COUNT(*) AS quote_count
  FROM sets a JOIN sets b ON a.order_no = b.order_no AND a.item_id < b.item_id GROUP BY ALL HAVING COUNT(*) >= 5),
every AS (SELECT COUNT(DISTINCT order_no) AS total FROM quote_lines)
SELECT item_a, item_b, quote_count, qa.n AS quotes_a, qb.n AS quotes_b,
  CAST(quote_count * total AS DOUBLE) / (qa.n * qb.n) AS lift
FROM pairs JOIN quotes qa ON qa.item_id = item_a JOIN quotes qb ON qb.item_id = item_b, every
WHERE quote_count * total > qa.n * qb.n"""

# DuckDB's levenshtein counts bytes, so every character beyond ASCII is first given one of its own.
CUSTOMER_NAME_MATCHES_SQL = """
WITH every AS (SELECT customer_name AS name FROM quote_lines UNION ALL SELECT customer_name FROM order_lines),
names AS (SELECT name, COUNT(*) AS n FROM every WHERE name IS NOT NULL GROUP BY ALL),
letters AS (SELECT DISTINCT unnest(string_split(name, '')) AS c FROM names),
own AS (
  SELECT string_agg(c, '' ORDER BY c) AS wide, string_agg(chr(CAST(k AS INTEGER)), '' ORDER BY c) AS narrow
  FROM (SELECT c, ROW_NUMBER() OVER (ORDER BY c) AS k FROM letters WHERE strlen(c) > 1)),
plain AS (
  SELECT name, n, translate(translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    COALESCE(wide, ''), COALESCE(narrow, '')) AS p
  FROM names, own)
SELECT a.name AS name_a, b.name AS name_b, CAST(levenshtein(a.p, b.p) AS INTEGER) AS distance, a.n AS lines_a, b.n AS lines_b
FROM plain a JOIN plain b ON a.name < b.name AND abs(length(a.p) - length(b.p)) <= 2 AND levenshtein(a.p, b.p) <= 2"""

QUOTES_ALREADY_ORDERED_SQL = """
WITH quotes AS (
  SELECT DISTINCT ON (order_no, line_no) * FROM quote_lines WHERE location_id BETWEEN 10001 AND 10015 AND open_value > 0),
orders AS (
  SELECT DISTINCT ON (order_no, line_no) *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{3})?')
    THEN TRY_CAST(order_date AS TIMESTAMP) END AS ordered FROM order_lines)
SELECT q.order_no, q.line_no, q.location_id, q.customer_id, q.created_by, q.item_id, q.open_value, q.qty_ordered AS quoted_qty,
  CAST(COALESCE(SUM(o.qty_ordered), 0) AS DECIMAL(29,4)) AS ordered_qty, COUNT(DISTINCT o.order_no) AS order_count,
  MIN(ordered) AS first_ordered
FROM quotes q JOIN orders o ON q.location_id = o.location_id AND q.customer_id = o.customer_id AND q.item_id = o.item_id AND ordered >= q.order_date
GROUP BY ALL"""
