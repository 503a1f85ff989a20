"""Reference SQL (DuckDB dialect) stating what the transfer reports return.

Run time 2025-01-08 12:00:00; overdue means shipped and at least 7 calendar
days since the transfer date.
"""

OPEN_TRANSFERS_CTE = """
hdr AS (
  SELECT DISTINCT ON (transfer_no) * FROM transfer_hdr
  WHERE delete_flag <> 'Y' AND complete_flag <> 'Y'
),
link AS (SELECT po_no, max(order_number) AS order_number FROM transfer_order_link GROUP BY po_no),
open_transfers AS (
  SELECT h.transfer_no, f.name AS from_name, t.name AS to_name,
         CAST(h.transfer_date AS DATE) AS transfer_date, CAST(h.shipping_date AS DATE) AS shipping_date,
         h.shipped_flag, CAST(h.received_date AS DATE) AS received_date, l.order_number, h.created_by,
         CAST(h.date_created AS DATE) AS date_created, COALESCE(c.name, '') AS carrier_name, h.approved,
         CASE WHEN h.complete_flag = 'Y' THEN 'Y' ELSE 'N' END AS completed, h.complete_flag,
         COALESCE(h.transfer_tracking_no, 'Not available (blank)') AS transfer_tracking_no, h.delete_flag,
         CAST(DATE '2025-01-08' - CAST(h.transfer_date AS DATE) AS INTEGER) AS days_since_transfer
  FROM hdr h
  LEFT JOIN link l ON l.po_no = h.transfer_no
  LEFT JOIN address f ON f.id = h.from_location_id
  LEFT JOIN address t ON t.id = h.to_location_id
  LEFT JOIN address c ON c.id = h.carrier_id
)
"""

OPEN_TRANSFERS_SQL = f"""
WITH {OPEN_TRANSFERS_CTE}
SELECT * FROM open_transfers
ORDER BY shipping_date NULLS FIRST, received_date NULLS FIRST, transfer_no
"""

AGED_TRANSFERS_SQL = f"""
WITH {OPEN_TRANSFERS_CTE}
SELECT transfer_no, from_name, to_name, shipped_flag, transfer_tracking_no,
       CAST(SUM(days_since_transfer) AS BIGINT) AS total_days
FROM open_transfers
WHERE shipped_flag = 'Y' AND days_since_transfer >= 7
  AND from_name IS NOT NULL AND to_name IS NOT NULL AND transfer_tracking_no IS NOT NULL
GROUP BY ALL
"""

PARTIAL_TRANSFERS_SQL = f"""
WITH {OPEN_TRANSFERS_CTE}
SELECT transfer_no, from_name, to_name, count(received_date) AS received_count
FROM open_transfers
WHERE shipped_flag = 'Y' AND days_since_transfer >= 7 AND received_date IS NOT NULL
  AND from_name IS NOT NULL AND to_name IS NOT NULL
GROUP BY ALL
"""

OVERDUE_TRANSFER_DETAIL_SQL = f"""
WITH {OPEN_TRANSFERS_CTE}
SELECT transfer_no, from_name, to_name, carrier_name, transfer_tracking_no, transfer_date, shipping_date,
       received_date, order_number, days_since_transfer,
       CASE WHEN received_date IS NOT NULL THEN 'partly received' ELSE 'in transit' END AS receipt_state
FROM open_transfers
WHERE shipped_flag = 'Y' AND days_since_transfer >= 7
ORDER BY days_since_transfer DESC, transfer_no
"""

TRANSFER_LANE_BACKLOG_SQL = """
WITH h AS (
  SELECT DISTINCT ON (transfer_no) *,
         CAST(DATE '2025-01-08' - CAST(transfer_date AS DATE) AS INTEGER) AS age
  FROM transfer_hdr WHERE delete_flag <> 'Y' AND complete_flag <> 'Y'
)
SELECT from_location_id, to_location_id, count(*) AS open_count,
       count(*) FILTER (WHERE shipped_flag = 'Y') AS shipped_count,
       count(*) FILTER (WHERE shipped_flag = 'Y' AND age >= 7) AS overdue_count,
       count(*) FILTER (WHERE shipped_flag = 'Y' AND age >= 7 AND received_date IS NOT NULL) AS partial_count,
       CAST(max(age) AS INTEGER) AS oldest_days
FROM h GROUP BY from_location_id, to_location_id
"""

CARRIER_TRANSFER_BACKLOG_SQL = """
WITH h AS (
  SELECT DISTINCT ON (transfer_no) *,
         CAST(DATE '2025-01-08' - CAST(transfer_date AS DATE) AS INTEGER) AS age
  FROM transfer_hdr WHERE delete_flag <> 'Y' AND complete_flag <> 'Y'
), c AS (
  SELECT carrier_id, count(*) AS open_count,
         count(*) FILTER (WHERE shipped_flag = 'Y' AND age >= 7 AND received_date IS NULL) AS overdue_count,
         count(*) FILTER (WHERE shipped_flag = 'Y' AND age >= 7 AND received_date IS NULL
                          AND (transfer_tracking_no IS NULL OR trim(transfer_tracking_no) = '')) AS overdue_untracked
  FROM h GROUP BY carrier_id
)
SELECT c.carrier_id, a.name AS carrier_name, open_count, overdue_count, overdue_untracked
FROM c LEFT JOIN address a ON a.id = c.carrier_id
"""

TRANSFER_TRANSIT_TIMES_SQL = """
WITH h AS (
  SELECT DISTINCT ON (transfer_no) from_location_id, to_location_id,
         CAST(CAST(received_date AS DATE) - CAST(shipping_date AS DATE) AS INTEGER) AS transit_days
  FROM transfer_hdr
  WHERE (delete_flag IS NULL OR delete_flag <> 'Y') AND shipped_flag = 'Y'
    AND shipping_date IS NOT NULL AND received_date IS NOT NULL
)
SELECT from_location_id, to_location_id, count(*) AS transfer_count,
       avg(transit_days) AS avg_transit_days,
       CAST(quantile_cont(transit_days, 0.5) AS DOUBLE) AS median_transit_days,
       CAST(max(transit_days) AS INTEGER) AS max_transit_days
FROM h WHERE transit_days >= 0
GROUP BY from_location_id, to_location_id
"""

TRANSFER_LINK_FANOUT_SQL = r"""
SELECT po_no AS transfer_no, count(*) AS link_rows, count(DISTINCT order_number) AS distinct_orders,
       max(order_number) AS max_order_number,
       CAST(max(CASE WHEN regexp_full_match(order_number, '[0-9]+') THEN CAST(order_number AS HUGEINT) END)
            AS BIGINT) AS max_order_numeric
FROM transfer_order_link
WHERE po_no IN (SELECT transfer_no FROM transfer_hdr)
GROUP BY po_no
"""

COLUMN_WIDTH_PROFILE_SQL = f"""
WITH {OPEN_TRANSFERS_CTE},
w AS (
  SELECT
    max(length(CAST(NULLIF(transfer_no, 0) AS VARCHAR))) AS transfer_no,
    max(length(NULLIF(from_name, ''))) AS from_name,
    max(length(NULLIF(to_name, ''))) AS to_name,
    max(length(CAST(transfer_date AS VARCHAR))) AS transfer_date,
    max(length(CAST(shipping_date AS VARCHAR))) AS shipping_date,
    max(length(NULLIF(shipped_flag, ''))) AS shipped_flag,
    max(length(CAST(received_date AS VARCHAR))) AS received_date,
    max(length(NULLIF(order_number, ''))) AS order_number,
    max(length(NULLIF(created_by, ''))) AS created_by,
    max(length(CAST(date_created AS VARCHAR))) AS date_created,
    max(length(NULLIF(carrier_name, ''))) AS carrier_name,
    max(length(NULLIF(approved, ''))) AS approved,
    max(length(NULLIF(completed, ''))) AS completed,
    max(length(NULLIF(complete_flag, ''))) AS complete_flag,
    max(length(NULLIF(transfer_tracking_no, ''))) AS transfer_tracking_no,
    max(length(NULLIF(delete_flag, ''))) AS delete_flag,
    max(length(CAST(NULLIF(days_since_transfer, 0) AS VARCHAR))) AS days_since_transfer
  FROM open_transfers
), u AS (UNPIVOT w ON COLUMNS(*) INTO NAME column_name VALUE len)
SELECT CAST(o.ordinal AS INTEGER) AS ordinal, o.column_name,
       CAST(2 + greatest(length(o.column_name), COALESCE(u.len, 0)) AS INTEGER) AS width
FROM (SELECT unnest(['transfer_no', 'from_name', 'to_name', 'transfer_date', 'shipping_date',
                     'shipped_flag', 'received_date', 'order_number', 'created_by', 'date_created',
                     'carrier_name', 'approved', 'completed', 'complete_flag', 'transfer_tracking_no',
                     'delete_flag', 'days_since_transfer']) AS column_name,
             generate_subscripts(['transfer_no', 'from_name', 'to_name', 'transfer_date', 'shipping_date',
                     'shipped_flag', 'received_date', 'order_number', 'created_by', 'date_created',
                     'carrier_name', 'approved', 'completed', 'complete_flag', 'transfer_tracking_no',
                     'delete_flag', 'days_since_transfer'], 1) AS ordinal) o
LEFT JOIN u ON u.column_name = o.column_name
"""

TRANSFER_HDR_QUALITY_SQL = """
SELECT h.from_location_id, count(*) AS row_count, count(*) - count(DISTINCT h.transfer_no) AS repeated_rows,
       count(*) FILTER (WHERE h.transfer_date IS NULL) AS null_transfer_date,
       count(*) FILTER (WHERE h.date_created > h.transfer_date) AS created_after_transfer,
       count(*) FILTER (WHERE h.shipped_flag = 'Y' AND h.shipping_date IS NULL) AS shipped_without_date,
       count(*) FILTER (WHERE (h.shipped_flag IS NULL OR h.shipped_flag <> 'Y') AND h.received_date IS NOT NULL)
         AS received_not_shipped,
       count(*) FILTER (WHERE h.shipped_flag = 'y' OR h.complete_flag = 'y' OR h.delete_flag = 'y'
                        OR h.approved = 'y') AS lower_case_flags,
       count(*) FILTER (WHERE t.id IS NULL) AS unknown_to_location,
       count(*) FILTER (WHERE h.carrier_id IS NOT NULL AND c.id IS NULL) AS unknown_carrier,
       CAST(max(CASE WHEN f.id IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS unknown_from_location
FROM transfer_hdr h
LEFT JOIN address f ON f.id = h.from_location_id
LEFT JOIN address t ON t.id = h.to_location_id
LEFT JOIN address c ON c.id = h.carrier_id
GROUP BY h.from_location_id
"""

TRANSIT_PEAK_BY_LANE_SQL = """
WITH once AS (SELECT DISTINCT ON (transfer_no) * FROM transfer_hdr
  WHERE delete_flag IS DISTINCT FROM 'Y' AND shipped_flag = 'Y' AND shipping_date IS NOT NULL),
spans AS (
  SELECT from_location_id, to_location_id, CAST(shipping_date AS DATE) AS a,
    CASE WHEN received_date IS NOT NULL THEN CAST(received_date AS DATE)
      WHEN delete_flag <> 'Y' AND complete_flag <> 'Y' THEN DATE '2025-01-08' END AS b
  FROM once),
days AS (
  SELECT from_location_id, to_location_id, unnest(generate_series(a, LEAST(b, DATE '2025-01-08'), INTERVAL 1 DAY)) AS day
  FROM spans WHERE b >= a),
counts AS (SELECT from_location_id, to_location_id, day, COUNT(*) AS n FROM days GROUP BY ALL),
peaks AS (SELECT *, MAX(n) OVER (PARTITION BY from_location_id, to_location_id) AS most FROM counts)
SELECT from_location_id, to_location_id, most AS peak_count, COUNT(*) AS peak_days, CAST(MIN(day) AS DATE) AS first_peak_day
FROM peaks WHERE n = most GROUP BY ALL"""
