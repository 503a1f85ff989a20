"""Reference SQL (DuckDB dialect) stating what the sales reports return.

Each constant computes one report over the raw extracts, registered as
views under their table names, with the weekly settings: branches
10001-10015, run time 2025-01-08 12:00:00, buckets (0,30] (30,60] (60,90]
(90,180] (180,inf).  The tests compare each Spark plan with its constant.
"""

# Order-line dates are text; only 'yyyy-MM-dd HH:mm:ss[.SSS]' naming a real time counts.
ORDER_TS = (
    r"CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?') "
    r"THEN TRY_CAST(order_date AS TIMESTAMP) END"
)


def age_days(ts: str, as_of: str = "TIMESTAMP '2025-01-08 12:00:00'") -> str:
    """Whole 24-hour periods from ``ts`` to the run time, rounded down."""
    return f"CAST(floor((epoch_us({as_of}) - epoch_us({ts})) / 86400000000.0) AS INTEGER)"


def bucket_order(age: str) -> str:
    return (
        f"CASE WHEN {age} BETWEEN 1 AND 30 THEN 1 WHEN {age} BETWEEN 31 AND 60 THEN 2 "
        f"WHEN {age} BETWEEN 61 AND 90 THEN 3 WHEN {age} BETWEEN 91 AND 180 THEN 4 "
        f"WHEN {age} > 180 THEN 5 END"
    )


def bucket_label(order: str) -> str:
    return (
        f"CASE {order} WHEN 1 THEN '0-30' WHEN 2 THEN '30-60' WHEN 3 THEN '60-90' "
        f"WHEN 4 THEN '90-180' WHEN 5 THEN '180+' END"
    )


BRANCH = "location_id BETWEEN 10001 AND 10015"
PREFIX = "'B' || lpad(CAST(location_id - 10000 AS VARCHAR), 2, '0')"


def rounded(expr: str) -> str:
    """Exact sum, 0 when all null, rounded half to even to a whole unit."""
    return f"CAST(round_even(COALESCE(SUM({expr}), 0), 0) AS BIGINT)"


def exact(expr: str) -> str:
    return f"CAST(COALESCE(SUM({expr}), 0) AS DECIMAL(29,4))"


def _aging(table: str, ts: str) -> str:
    return f"""
WITH aged AS (
  SELECT sales_location, open_value, {bucket_order(age_days(ts))} AS bucket_order
  FROM {table}
  WHERE {BRANCH} AND sales_location IS NOT NULL
)
SELECT sales_location, {bucket_label('bucket_order')} AS age_bucket,
       CAST(bucket_order AS INTEGER) AS bucket_order, {rounded('open_value')} AS open_value
FROM aged WHERE bucket_order IS NOT NULL
GROUP BY sales_location, bucket_order
ORDER BY sales_location, bucket_order
"""


QUOTE_AGING_SQL = _aging("quote_lines", "order_date")
ORDER_AGING_SQL = _aging("order_lines", ORDER_TS)

AGING_DENSE_GRID_SQL = f"""
WITH lines AS (
  SELECT 'quotes' AS report, sales_location, open_value, {bucket_order(age_days('order_date'))} AS bucket_order
  FROM quote_lines WHERE {BRANCH}
  UNION ALL
  SELECT 'orders', sales_location, open_value, {bucket_order(age_days(ORDER_TS))}
  FROM order_lines WHERE {BRANCH}
), v AS (
  SELECT report, sales_location, bucket_order, count(*) AS line_count, {rounded('open_value')} AS open_value
  FROM lines WHERE bucket_order IS NOT NULL AND sales_location IS NOT NULL
  GROUP BY report, sales_location, bucket_order
), grid AS (
  SELECT DISTINCT r.report, a.name AS sales_location, b.bucket_order
  FROM address a, (VALUES ('quotes'), ('orders')) r(report), range(1, 6) b(bucket_order)
  WHERE a.id BETWEEN 10001 AND 10015 AND a.name IS NOT NULL
)
SELECT g.report, g.sales_location, {bucket_label('g.bucket_order')} AS age_bucket,
       CAST(g.bucket_order AS INTEGER) AS bucket_order,
       CAST(COALESCE(v.line_count, 0) AS BIGINT) AS line_count,
       CAST(COALESCE(v.open_value, 0) AS BIGINT) AS open_value
FROM grid g LEFT JOIN v ON v.report = g.report AND v.sales_location = g.sales_location
  AND v.bucket_order = g.bucket_order
"""

WEEKLY_AGING_HISTORY_SQL = f"""
WITH runs AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-10-02 12:00:00', TIMESTAMP '2025-01-08 12:00:00',
                                INTERVAL 7 DAY)) AS as_of
), lines AS (
  SELECT sales_location, open_value, {ORDER_TS} AS ts FROM order_lines
  WHERE {BRANCH} AND sales_location IS NOT NULL
), aged AS (
  SELECT r.as_of, l.sales_location, l.open_value,
         {bucket_order(age_days('l.ts', 'r.as_of'))} AS bucket_order
  FROM lines l, runs r
)
SELECT as_of, sales_location, {bucket_label('bucket_order')} AS age_bucket,
       CAST(bucket_order AS INTEGER) AS bucket_order, {rounded('open_value')} AS open_value
FROM aged WHERE bucket_order IS NOT NULL
GROUP BY as_of, sales_location, bucket_order
"""

SALESREP_ORDER_AGING_SQL = f"""
WITH aged AS (
  SELECT location_id, salesrep, open_value, {bucket_order(age_days(ORDER_TS))} AS bucket_order
  FROM order_lines WHERE {BRANCH}
)
SELECT location_id, salesrep, {bucket_label('bucket_order')} AS age_bucket,
       count(*) AS line_count, {rounded('open_value')} AS open_value
FROM aged WHERE bucket_order IS NOT NULL
GROUP BY location_id, salesrep, bucket_order
"""

QUOTE_SUMMARY_SQL = f"""
SELECT location_id, {PREFIX} AS prefix, customer_name, created_by, last_name, order_no, po_no,
       job_name, item_id, CAST(month(order_date) AS INTEGER) AS month,
       CAST(year(order_date) AS INTEGER) AS year, {exact('open_value')} AS open_value
FROM quote_lines
WHERE {BRANCH} AND customer_name IS NOT NULL AND created_by IS NOT NULL AND last_name IS NOT NULL
  AND order_no IS NOT NULL AND po_no IS NOT NULL AND job_name IS NOT NULL AND item_id IS NOT NULL
  AND order_date IS NOT NULL
GROUP BY ALL
"""

ORDERS_BY_TAKER_SQL = f"""
SELECT location_id, {PREFIX} AS prefix, created_by, customer_name, po_no,
       COALESCE(job_name, 'Not available (blank)') AS job_name, {rounded('open_value')} AS open_value
FROM order_lines
WHERE {BRANCH} AND created_by IS NOT NULL AND customer_name IS NOT NULL AND po_no IS NOT NULL
GROUP BY ALL
"""

ORDERS_BY_CUSTOMER_SQL = f"""
WITH l AS (
  SELECT location_id, {PREFIX} AS prefix, customer_name, created_by, order_no, salesrep, po_no,
         COALESCE(job_name, 'Not available (blank)') AS job_name, {ORDER_TS} AS order_date, open_value
  FROM order_lines WHERE {BRANCH}
)
SELECT location_id, prefix, customer_name, created_by, order_no, salesrep, po_no, job_name,
       order_date, {rounded('open_value')} AS open_value
FROM l
WHERE customer_name IS NOT NULL AND created_by IS NOT NULL AND order_no IS NOT NULL
  AND salesrep IS NOT NULL AND po_no IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
"""

BRANCH_COVERAGE_SQL = f"""
WITH b AS (SELECT CAST(range AS BIGINT) AS location_id FROM range(10001, 10016)),
r AS (SELECT * FROM (VALUES ('quotes'), ('orders')) t(report)),
c AS (
  SELECT 'quotes' AS report, location_id, count(*) AS n FROM quote_lines GROUP BY location_id
  UNION ALL
  SELECT 'orders', location_id, count(*) FROM order_lines GROUP BY location_id
)
SELECT r.report, b.location_id, 'B' || lpad(CAST(b.location_id - 10000 AS VARCHAR), 2, '0') AS prefix,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS n_rows, COALESCE(c.n, 0) = 0 AS is_empty
FROM b CROSS JOIN r LEFT JOIN c ON c.report = r.report AND c.location_id = b.location_id
"""

OPEN_VALUE_BY_BRANCH_MONTH_SQL = f"""
WITH l AS (SELECT location_id, order_no, open_value, {ORDER_TS} AS ts FROM order_lines WHERE {BRANCH})
SELECT location_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       count(*) AS line_count, count(DISTINCT order_no) AS order_count, {exact('open_value')} AS open_value
FROM l WHERE ts IS NOT NULL
GROUP BY ALL
"""

TOP_CUSTOMERS_OPEN_ORDERS_SQL = f"""
WITH c AS (
  SELECT location_id, customer_id, {exact('open_value')} AS open_value, count(*) AS line_count
  FROM order_lines WHERE {BRANCH} GROUP BY location_id, customer_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY open_value DESC, customer_id) AS rk FROM c
)
SELECT location_id, CAST(rk AS INTEGER) AS rank, customer_id, open_value, line_count FROM r WHERE rk <= 10
"""

TAKER_QUOTE_BACKLOG_SQL = f"""
SELECT location_id, created_by, count(DISTINCT order_no) AS quote_count, count(*) AS line_count,
       {exact('open_value')} AS open_value,
       {exact(f"CASE WHEN {age_days('order_date')} > 90 THEN open_value END")} AS value_over_90,
       min(order_date) AS oldest_order_date
FROM quote_lines WHERE {BRANCH}
GROUP BY location_id, created_by
"""

STALE_QUOTES_SQL = f"""
SELECT location_id, customer_id, order_no, order_date, {age_days('order_date')} AS days_open,
       count(*) AS line_count, {exact('open_value')} AS open_value
FROM quote_lines
WHERE {BRANCH} AND {age_days('order_date')} > 180
GROUP BY location_id, customer_id, order_no, order_date
HAVING COALESCE(SUM(open_value), 0) > 0
"""

ITEM_QUOTE_DEMAND_SQL = f"""
SELECT item_id, count(DISTINCT order_no) AS quote_count,
       CAST(SUM(qty_ordered) AS DECIMAL(29,4)) AS qty_quoted, {exact('open_value')} AS open_value,
       count(DISTINCT location_id) AS location_count
FROM quote_lines GROUP BY item_id
"""

QUOTE_ORDER_CUSTOMER_OVERLAP_SQL = f"""
WITH q AS (
  SELECT location_id, customer_id, count(DISTINCT order_no) AS quote_count, {exact('open_value')} AS quote_value
  FROM quote_lines WHERE {BRANCH} GROUP BY ALL
), o AS (
  SELECT location_id, customer_id, count(DISTINCT order_no) AS order_count, {exact('open_value')} AS order_value
  FROM order_lines WHERE {BRANCH} GROUP BY ALL
)
SELECT q.location_id, q.customer_id, quote_count, quote_value, order_count, order_value
FROM q JOIN o ON o.location_id = q.location_id AND o.customer_id = q.customer_id
"""

EXTRACT_PREVIEW_SQL = f"""
WITH d AS (
  SELECT DISTINCT ON (location_id, order_no, line_no) location_id, order_no, line_no, customer_name,
         item_id, open_value
  FROM quote_lines WHERE {BRANCH}
), r AS (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY order_no, line_no) AS rk FROM d
)
SELECT location_id, CAST(rk AS INTEGER) AS preview_rank, order_no, line_no, customer_name, item_id, open_value
FROM r WHERE rk <= 5
"""

QUOTE_LINES_QUALITY_SQL = """
WITH d AS (SELECT location_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM quote_lines) GROUP BY location_id),
p AS (
  SELECT location_id, count(*) AS row_count,
         count(*) FILTER (WHERE po_no IS NULL) AS null_po_no,
         count(*) FILTER (WHERE job_name IS NULL) AS null_job_name,
         count(*) FILTER (WHERE last_name IS NULL) AS null_last_name,
         count(*) FILTER (WHERE open_value IS NULL) AS null_open_value,
         count(*) FILTER (WHERE open_value < 0) AS negative_open_value,
         count(*) FILTER (WHERE order_date > TIMESTAMP '2025-01-08 12:00:00') AS future_dated
  FROM quote_lines GROUP BY location_id
)
SELECT p.location_id, p.row_count, p.row_count - d.n_distinct AS repeated_rows, null_po_no, null_job_name,
       null_last_name, null_open_value, negative_open_value, future_dated,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM address a WHERE a.id = p.location_id) THEN 0 ELSE 1 END AS INTEGER)
         AS unknown_location
FROM p JOIN d ON d.location_id = p.location_id
"""

ORDER_LINES_QUALITY_SQL = f"""
WITH d AS (SELECT location_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM order_lines) GROUP BY location_id),
l AS (SELECT *, {ORDER_TS} AS ts FROM order_lines),
p AS (
  SELECT location_id, count(*) AS row_count,
         count(*) FILTER (WHERE order_date IS NOT NULL AND ts IS NULL) AS bad_date,
         count(*) FILTER (WHERE order_date IS NULL) AS null_date,
         count(*) FILTER (WHERE ts < TIMESTAMP '1901-01-01 00:00:00') AS sentinel_date,
         count(*) FILTER (WHERE po_no IS NULL) AS null_po_no,
         count(*) FILTER (WHERE job_name IS NULL) AS null_job_name,
         count(*) FILTER (WHERE salesrep IS NULL) AS null_salesrep,
         count(*) FILTER (WHERE open_value IS NULL) AS null_open_value
  FROM l GROUP BY location_id
)
SELECT p.location_id, row_count, row_count - n_distinct AS repeated_rows, bad_date, null_date,
       sentinel_date, null_po_no, null_job_name, null_salesrep, null_open_value
FROM p JOIN d ON d.location_id = p.location_id
"""

ORDER_LINES_QUARANTINE_SQL = f"""
WITH l AS (SELECT *, {ORDER_TS} AS ts FROM order_lines)
SELECT order_no, line_no, location_id, order_date AS order_date_text,
       CASE WHEN ts IS NULL THEN 'bad_order_date' ELSE 'null_open_value' END AS reason
FROM l WHERE ts IS NULL OR open_value IS NULL
"""

OPEN_VALUE_SUBTOTALS_SQL = """
SELECT CASE GROUPING_ID(location_id, salesrep, customer_id) WHEN 7 THEN 'company' WHEN 3 THEN 'branch' WHEN 1 THEN 'salesrep' ELSE 'customer' END AS level,
  location_id, salesrep, customer_id, CAST(COALESCE(SUM(open_value), 0) AS DECIMAL(29,4)) AS open_value,
  COUNT(DISTINCT order_no) AS order_count, COUNT(DISTINCT customer_id) AS customer_count
FROM order_lines WHERE location_id BETWEEN 10001 AND 10015
GROUP BY GROUPING SETS ((), (location_id), (location_id, salesrep), (location_id, salesrep, customer_id))"""
