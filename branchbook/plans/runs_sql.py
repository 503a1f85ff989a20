"""Reference SQL (DuckDB dialect) for what the weekly runs return."""

from branchbook.plans import pricing_sql, returns_sql, transfers_sql
from branchbook.plans.sales_sql import ORDER_AGING_SQL, QUOTE_AGING_SQL

QUOTES_ORDERS_RUN_SQL = f"""
SELECT 'quotes' AS report, * FROM ({QUOTE_AGING_SQL})
UNION ALL
SELECT 'orders' AS report, * FROM ({ORDER_AGING_SQL})
"""


def _counts(pairs: list[tuple[str, str]], name_col: str = "table_name") -> str:
    parts = [
        f"SELECT {i} AS pos, '{name}' AS {name_col}, count(*) AS row_count FROM ({sql})"
        for i, (name, sql) in enumerate(pairs)
    ]
    return f"SELECT {name_col}, row_count FROM ({' UNION ALL '.join(parts)}) ORDER BY pos"


TRANSFERS_RETURNS_RUN_SQL = _counts(
    [
        ("open_transfers", transfers_sql.OPEN_TRANSFERS_SQL),
        ("aged_transfers", transfers_sql.AGED_TRANSFERS_SQL),
        ("partial_transfers", transfers_sql.PARTIAL_TRANSFERS_SQL),
        ("open_rma_lines", returns_sql.OPEN_RMA_LINES_SQL),
        ("rma_crosstab", returns_sql.RMA_CROSSTAB_SQL),
        ("open_returns", returns_sql.OPEN_RETURNS_SQL),
        ("returns_crosstab", returns_sql.RETURNS_CROSSTAB_SQL),
    ]
)

STOCK_OFFER_RUN_SQL = _counts(
    [
        ("raw", pricing_sql.STOCK_COST_BASE_SQL),
        ("audit", pricing_sql.STOCK_PRICE_AUDIT_SQL),
        ("final", pricing_sql.STOCK_OFFER_LIST_SQL),
    ],
    name_col="stage",
)

_LANDED = [
    ("address", 8), ("quote_lines", 53), ("order_lines", 21), ("transfer_hdr", 14),
    ("transfer_order_link", 5), ("rma_lines", 22), ("return_hdr", 9), ("return_line", 13),
    ("unvouched", 6), ("inv_mast", 9), ("inv_loc", 10), ("item_supplier", 7),
]

LAND_ERP_EXTRACTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({n} AS INTEGER) AS column_count FROM {t}"
    for t, n in _LANDED
)

REPLENISHMENT_SQL = """
WITH wanted AS (SELECT DISTINCT ON (order_no, line_no) * FROM order_lines WHERE qty_open > 0),
demand AS (SELECT item_id, location_id, SUM(qty_open) AS demand FROM wanted GROUP BY ALL),
stock AS (
  SELECT item_id, location_id, GREATEST(SUM(COALESCE(qty_on_hand - qty_allocated - qty_backordered, 0)), 0) AS free
  FROM inv_loc WHERE item_id IS NOT NULL GROUP BY ALL),
places AS (
  SELECT item_id, location_id, COALESCE(demand, 0) - COALESCE(free, 0) AS lack FROM demand FULL JOIN stock USING (item_id, location_id)),
laid AS (
  SELECT item_id, location_id, lack, SUM(lack) OVER (PARTITION BY item_id ORDER BY lack DESC, location_id) AS upto,
    (SELECT COALESCE(-SUM(p.lack), 0) FROM places p WHERE p.item_id = places.item_id AND p.lack < 0) AS spare
  FROM places WHERE lack > 0),
offers AS (
  SELECT DISTINCT ON (item_id) item_id, supplier_id, supplier_part_no, cost, lead_time_days
  FROM item_supplier s JOIN inv_mast m USING (inv_mast_uid) WHERE cost > 0 AND s.delete_flag IS DISTINCT FROM 'Y'
  ORDER BY item_id, cost, lead_time_days NULLS LAST, inventory_supplier_uid)
SELECT item_id, location_id, CAST(LEAST(lack, upto - spare) AS DECIMAL(29,4)) AS quantity, supplier_id, supplier_part_no, cost, lead_time_days
FROM laid LEFT JOIN offers USING (item_id) WHERE upto > spare"""

REPORTS_FROM_BRANCH_EXTRACTS_SQL = """
WITH branches AS (SELECT unnest(generate_series(10001, 10015)) AS location_id),
lines AS (
  SELECT 'quotes' AS report, location_id, order_no, open_value, requested_date FROM quote_lines
  UNION ALL SELECT 'orders', location_id, order_no, open_value, requested_date FROM order_lines),
every AS (SELECT * FROM branches, (VALUES ('quotes'), ('orders')) t(report))
SELECT report, location_id, COUNT(order_no) AS row_count, COUNT(DISTINCT order_no) AS order_count,
  CAST(COALESCE(SUM(open_value), 0) AS DECIMAL(29,4)) AS open_value, MIN(requested_date) AS first_requested, MAX(requested_date) AS last_requested
FROM every LEFT JOIN lines USING (report, location_id) GROUP BY ALL"""
