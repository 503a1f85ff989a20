"""Reference SQL (DuckDB dialect) for the tables the streaming jobs end with.

Once every file has arrived, each streamed table equals these queries over
the whole extract.
"""

from branchbook.plans.sales_sql import ORDER_AGING_SQL, exact

ORDER_AGING_STREAM_SQL = ORDER_AGING_SQL

QUOTE_VALUE_STREAM_SQL = f"""
SELECT location_id, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS line_count, {exact('open_value')} AS open_value
FROM quote_lines GROUP BY ALL
"""

OPEN_TRANSFER_STREAM_SQL = """
WITH h AS (
  SELECT DISTINCT ON (transfer_no) * FROM transfer_hdr WHERE delete_flag <> 'Y' AND complete_flag <> 'Y'
)
SELECT from_location_id, to_location_id, count(*) AS open_count,
       count(*) FILTER (WHERE shipped_flag = 'Y') AS shipped_count
FROM h GROUP BY from_location_id, to_location_id
"""

ORDER_BOOK_STREAM_SQL = """
WITH last AS (
  SELECT order_no, arg_max(location_id, as_of) AS location_id, arg_max(open_value, as_of) AS v, MAX(as_of) AS as_of
  FROM order_history GROUP BY order_no),
tagged AS (SELECT *, as_of = (SELECT MAX(as_of) FROM order_history) AS is_open FROM last)
SELECT location_id, COUNT(*) FILTER (is_open) AS open_orders, CAST(COALESCE(SUM(v) FILTER (is_open), 0) AS BIGINT) AS open_value,
  COUNT(*) FILTER (NOT is_open) AS finished_orders, CAST(COALESCE(SUM(v) FILTER (NOT is_open), 0) AS BIGINT) AS finished_value
FROM tagged GROUP BY location_id"""
