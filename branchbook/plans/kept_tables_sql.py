"""Reference SQL (DuckDB dialect) stating what the kept tables hold."""

ORDER_STATE_PERIODS_SQL = """
WITH book AS (SELECT DISTINCT * FROM order_history),
runs AS (SELECT as_of, ROW_NUMBER() OVER (ORDER BY as_of) AS k, LEAD(as_of) OVER (ORDER BY as_of) AS after FROM (SELECT DISTINCT as_of FROM book)),
grouped AS (
  SELECT *, k - ROW_NUMBER() OVER (PARTITION BY order_no, location_id, prefix, customer_name, created_by, salesrep, po_no, job_name,
    order_date, open_value ORDER BY as_of) AS island
  FROM book JOIN runs USING (as_of))
SELECT order_no, MIN(as_of) AS valid_from, arg_max(struct_pack(a := after), as_of).a AS valid_to, location_id, prefix, customer_name, created_by, salesrep, po_no,
  job_name, order_date, open_value
FROM grouped GROUP BY order_no, island, location_id, prefix, customer_name, created_by, salesrep, po_no, job_name, order_date, open_value"""
