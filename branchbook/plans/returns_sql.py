"""Reference SQL (DuckDB dialect) stating what the return reports return.

Closed supplier-return statuses are 974, 975 and 976; described statuses are
702 Open, 974 Shipped, 975 Vouched, 976 Canceled; crosstab years 2019-2025.
"""

from branchbook.plans.sales_sql import age_days, bucket_label, bucket_order, exact, rounded

OPEN_RMA_CTE = """
open_rma AS (
  SELECT order_no AS rma_number, line_no, item_id, item_desc, order_date, source_location_id,
         location_id AS sales_location_id, taker, order_salesrep_last_name, customer_id, customer_name,
         unit_size, unit_of_measure, qty_ordered, qty_canceled, unit_price, open_line_value, approved,
         job_id, qty_open, location_name AS sales_location_name, confirmed_receipt_type,
         CAST(year(order_date) AS INTEGER) AS order_year
  FROM rma_lines WHERE qty_open > 0
)
"""

OPEN_RMA_LINES_SQL = f"WITH {OPEN_RMA_CTE} SELECT * FROM open_rma ORDER BY rma_number, line_no"

RMA_BY_LOCATION_YEAR_CTE = f"""
{OPEN_RMA_CTE},
rma_long AS (
  SELECT sales_location_name, order_year, count(DISTINCT rma_number) AS rma_count,
         {rounded('open_line_value')} AS open_value
  FROM open_rma WHERE sales_location_name IS NOT NULL AND order_year IS NOT NULL
  GROUP BY sales_location_name, order_year
)
"""

RMA_BY_LOCATION_YEAR_SQL = f"WITH {RMA_BY_LOCATION_YEAR_CTE} SELECT * FROM rma_long"


def _spread(table: str, key: str, year: str, measures: list[str]) -> str:
    cells = ", ".join(
        f"CAST(COALESCE(SUM(CASE WHEN {year} = {y} THEN {m} END), 0) AS BIGINT) AS {m}_{y}"
        for m in measures
        for y in range(2019, 2026)
    )
    return f"SELECT {key}, {cells} FROM {table} WHERE {year} BETWEEN 2019 AND 2025 GROUP BY {key} ORDER BY {key}"


RMA_CROSSTAB_SQL = (
    f"WITH {RMA_BY_LOCATION_YEAR_CTE} "
    + _spread("rma_long", "sales_location_name", "order_year", ["rma_count", "open_value"])
)

RMA_AGING_SQL = f"""
WITH a AS (
  SELECT location_name, order_no, open_line_value, {bucket_order(age_days('order_date'))} AS b
  FROM rma_lines WHERE qty_open > 0 AND location_name IS NOT NULL
)
SELECT location_name AS sales_location_name, {bucket_label('b')} AS age_bucket, CAST(b AS INTEGER) AS bucket_order,
       count(*) AS line_count, count(DISTINCT order_no) AS rma_count, {rounded('open_line_value')} AS open_value
FROM a WHERE b IS NOT NULL GROUP BY location_name, b
"""

RMA_CUSTOMER_EXPOSURE_SQL = f"""
SELECT customer_id, count(DISTINCT order_no) AS rma_count, count(*) AS line_count,
       CAST(SUM(qty_open) AS DECIMAL(29,4)) AS qty_open, {exact('open_line_value')} AS open_value,
       count(DISTINCT location_id) AS location_count
FROM rma_lines WHERE qty_open > 0 GROUP BY customer_id
"""

DISPLAY_FORMATTED_TOTALS_SQL = f"""
WITH {RMA_BY_LOCATION_YEAR_CTE}
SELECT sales_location_name, order_year, rma_count, format('{{:,}}', open_value) AS open_value_text FROM rma_long
"""

QUALIFYING_LINES_CTE = """
q AS (
  SELECT h.buyer_id, h.date_created, h.inventory_return_hdr_uid, h.location_id, h.return_number,
         h.rma_number, h.ship2_name, h.supplier_id, l.extended_price,
         CAST(CASE WHEN l.extended_price = 0
                   THEN round((l.qty_returned - l.qty_vouched) * s.moving_average_cost, 2)
                   ELSE 0 END AS DECIMAL(19,2)) AS calc_ext_price,
         l.item_id, l.line_number, l.qty_picked, l.qty_returned, l.qty_to_return, l.qty_vouched,
         CASE l.row_status_flag WHEN 702 THEN 'Open' WHEN 974 THEN 'Shipped' WHEN 975 THEN 'Vouched'
              WHEN 976 THEN 'Canceled' END AS line_status,
         CASE h.row_status_flag WHEN 702 THEN 'Open' WHEN 974 THEN 'Shipped' WHEN 975 THEN 'Vouched'
              WHEN 976 THEN 'Canceled' END AS header_status,
         l.supplier_part_number, l.unit_price AS l_unit_price, l.unit_quantity AS l_unit_quantity,
         a.name AS location_name, CAST(year(h.date_created) AS INTEGER) AS date_created_year
  FROM return_line l
  JOIN return_hdr h ON h.inventory_return_hdr_uid = l.inventory_return_hdr_uid
  JOIN address a ON a.id = h.location_id
  JOIN inv_loc s ON s.location_id = h.location_id AND s.inv_mast_uid = l.inv_mast_uid
  WHERE l.row_status_flag NOT IN (974, 975, 976)
    AND l.row_status_flag IN (702, 974, 975, 976) AND h.row_status_flag IN (702, 974, 975, 976)
)
"""

OPEN_RETURNS_CTE = f"""
{QUALIFYING_LINES_CTE},
open_returns AS (
  SELECT q.buyer_id, q.date_created, q.inventory_return_hdr_uid, q.location_id, q.return_number,
         q.rma_number, q.ship2_name, q.supplier_id, q.extended_price, q.calc_ext_price,
         u.extended_cost_home AS unvouch_cost, q.item_id, q.line_number, q.qty_picked, q.qty_returned,
         q.qty_to_return, q.qty_vouched, q.line_status, q.header_status, q.supplier_part_number,
         q.l_unit_price, q.l_unit_quantity, q.location_name, q.date_created_year
  FROM q LEFT JOIN unvouched u
    ON u.unvouched_document_no = CAST(q.return_number AS VARCHAR) AND u.line_number = q.line_number
)
"""

OPEN_RETURNS_SQL = f"WITH {OPEN_RETURNS_CTE} SELECT * FROM open_returns ORDER BY return_number, line_number"

RETURNS_BY_LOCATION_YEAR_CTE = f"""
{OPEN_RETURNS_CTE},
returns_long AS (
  SELECT location_name, date_created_year, count(DISTINCT inventory_return_hdr_uid) AS return_count,
         {rounded('l_unit_price')} AS unit_price_total
  FROM open_returns GROUP BY location_name, date_created_year
)
"""

RETURNS_BY_LOCATION_YEAR_SQL = f"WITH {RETURNS_BY_LOCATION_YEAR_CTE} SELECT * FROM returns_long"

RETURNS_CROSSTAB_SQL = (
    f"WITH {RETURNS_BY_LOCATION_YEAR_CTE} "
    + _spread("returns_long", "location_name", "date_created_year", ["return_count", "unit_price_total"])
)

SUPPLIER_RETURN_EXPOSURE_SQL = f"""
WITH {QUALIFYING_LINES_CTE},
uv AS (
  SELECT unvouched_document_no, line_number, SUM(extended_cost_home) AS cost
  FROM unvouched GROUP BY ALL
), s AS (
  SELECT q.supplier_id, count(*) AS line_count, count(DISTINCT q.inventory_return_hdr_uid) AS return_count,
         {exact('COALESCE(q.extended_price, 0) + COALESCE(q.calc_ext_price, 0)')} AS line_value,
         {exact('uv.cost')} AS unvouched_cost
  FROM q LEFT JOIN uv ON uv.unvouched_document_no = CAST(q.return_number AS VARCHAR)
                     AND uv.line_number = q.line_number
  GROUP BY q.supplier_id
)
SELECT s.supplier_id, a.name AS supplier_name, line_count, return_count, line_value, unvouched_cost
FROM s LEFT JOIN address a ON a.id = s.supplier_id
"""

RETURNS_STATUS_MIX_SQL = """
WITH j AS (
  SELECT h.location_id, l.row_status_flag AS line_status_code, h.row_status_flag AS header_status_code,
         l.inventory_return_hdr_uid
  FROM return_line l JOIN return_hdr h ON h.inventory_return_hdr_uid = l.inventory_return_hdr_uid
)
SELECT location_id, line_status_code, header_status_code,
       COALESCE(CASE line_status_code WHEN 702 THEN 'Open' WHEN 974 THEN 'Shipped' WHEN 975 THEN 'Vouched'
                WHEN 976 THEN 'Canceled' END, 'unknown') AS line_status,
       COALESCE(CASE header_status_code WHEN 702 THEN 'Open' WHEN 974 THEN 'Shipped' WHEN 975 THEN 'Vouched'
                WHEN 976 THEN 'Canceled' END, 'unknown') AS header_status,
       count(*) AS line_count, count(DISTINCT inventory_return_hdr_uid) AS return_count
FROM j GROUP BY location_id, line_status_code, header_status_code
"""

RETURN_AGING_SQL = f"""
WITH {QUALIFYING_LINES_CTE},
a AS (
  SELECT *, CASE
      WHEN (DATE '2025-01-08' - CAST(date_created AS DATE)) BETWEEN 1 AND 30 THEN 1
      WHEN (DATE '2025-01-08' - CAST(date_created AS DATE)) BETWEEN 31 AND 60 THEN 2
      WHEN (DATE '2025-01-08' - CAST(date_created AS DATE)) BETWEEN 61 AND 90 THEN 3
      WHEN (DATE '2025-01-08' - CAST(date_created AS DATE)) BETWEEN 91 AND 180 THEN 4
      WHEN (DATE '2025-01-08' - CAST(date_created AS DATE)) > 180 THEN 5 END AS b
  FROM q
)
SELECT location_name, {bucket_label('b')} AS age_bucket, CAST(b AS INTEGER) AS bucket_order,
       count(*) AS line_count, count(DISTINCT inventory_return_hdr_uid) AS return_count,
       {exact('COALESCE(extended_price, 0) + COALESCE(calc_ext_price, 0)')} AS line_value
FROM a WHERE b IS NOT NULL GROUP BY location_name, b
"""

UNVOUCHED_MULTI_MATCH_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT h.return_number, l.line_number
  FROM return_line l JOIN return_hdr h ON h.inventory_return_hdr_uid = l.inventory_return_hdr_uid
)
SELECT p.return_number, p.line_number, count(*) AS match_count, {exact('u.extended_cost_home')} AS cost_total
FROM pairs p JOIN unvouched u
  ON u.unvouched_document_no = CAST(p.return_number AS VARCHAR) AND u.line_number = p.line_number
GROUP BY p.return_number, p.line_number
HAVING count(*) >= 2
"""

RETURNS_DROPPED_LINES_SQL = """
WITH c AS (
  SELECT l.*, h.inventory_return_hdr_uid AS hdr_uid, h.location_id AS hdr_location_id,
         h.row_status_flag AS hdr_status
  FROM return_line l LEFT JOIN return_hdr h ON h.inventory_return_hdr_uid = l.inventory_return_hdr_uid
  WHERE l.row_status_flag NOT IN (974, 975, 976)
), r AS (
  SELECT CASE
      WHEN hdr_uid IS NULL THEN 'no header'
      WHEN NOT (row_status_flag IN (702, 974, 975, 976) AND hdr_status IN (702, 974, 975, 976))
        THEN 'unknown status'
      WHEN NOT EXISTS (SELECT 1 FROM address a WHERE a.id = c.hdr_location_id) THEN 'unknown location'
      WHEN NOT EXISTS (SELECT 1 FROM inv_loc s WHERE s.location_id = c.hdr_location_id
                       AND s.inv_mast_uid = c.inv_mast_uid) THEN 'no stock record'
    END AS reason
  FROM c
)
SELECT reason, count(*) AS line_count FROM r WHERE reason IS NOT NULL GROUP BY reason
"""

RMA_LINES_QUALITY_SQL = """
SELECT location_id, count(*) AS row_count, count(*) - count(DISTINCT (order_no, line_no)) AS repeated_rows,
       count(*) FILTER (WHERE qty_open IS NULL OR qty_open <= 0) AS not_open,
       count(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
       count(*) FILTER (WHERE open_line_value IS NULL) AS null_open_value,
       count(*) FILTER (WHERE location_name IS NULL) AS null_location_name,
       count(DISTINCT location_name) AS name_spellings
FROM rma_lines GROUP BY location_id
"""

RETURN_LINES_QUALITY_SQL = """
WITH j AS (
  SELECT l.*, h.location_id, h.inventory_return_hdr_uid AS hdr_uid,
         EXISTS (SELECT 1 FROM inv_loc s WHERE s.location_id = h.location_id
                 AND s.inv_mast_uid = l.inv_mast_uid) AS has_stock
  FROM return_line l LEFT JOIN return_hdr h ON h.inventory_return_hdr_uid = l.inventory_return_hdr_uid
)
SELECT location_id, count(*) AS line_count,
       count(*) - count(DISTINCT (inventory_return_hdr_uid, line_number)) AS repeated_rows,
       count(*) FILTER (WHERE hdr_uid IS NULL) AS no_header,
       count(*) FILTER (WHERE row_status_flag IS NULL) AS null_line_status,
       count(*) FILTER (WHERE row_status_flag IS NULL OR row_status_flag NOT IN (702, 974, 975, 976))
         AS undescribed_line_status,
       count(*) FILTER (WHERE unit_price IS NULL) AS null_unit_price,
       count(*) FILTER (WHERE extended_price IS NULL) AS null_extended_price,
       count(*) FILTER (WHERE qty_vouched IS NULL) AS null_qty_vouched,
       count(*) FILTER (WHERE hdr_uid IS NOT NULL AND NOT has_stock) AS no_stock_record
FROM j GROUP BY location_id
"""

UNVOUCHED_KEY_VARIANTS_SQL = """
WITH n AS (SELECT DISTINCT CAST(return_number AS VARCHAR) AS num FROM return_hdr),
u AS (
  SELECT u.unvouched_document_no, u.extended_cost_home,
         EXISTS (SELECT 1 FROM n WHERE n.num = u.unvouched_document_no) AS exact,
         EXISTS (SELECT 1 FROM n WHERE n.num = regexp_replace(trim(u.unvouched_document_no), '^0+([0-9])', '\\1'))
           AS loose
  FROM unvouched u
)
SELECT CASE WHEN exact THEN 'exact' WHEN loose THEN 'trim or zeros' ELSE 'none' END AS match_kind,
       count(*) AS unvouched_rows, count(DISTINCT unvouched_document_no) AS document_count,
       CAST(COALESCE(SUM(extended_cost_home), 0) AS DECIMAL(29,4)) AS cost_total
FROM u GROUP BY 1
"""
