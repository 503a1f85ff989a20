"""Reference SQL (DuckDB dialect) stating what the stock offer reports return.

Settings: excluded suppliers 130001-130029 and 130109, excluded locations
10021 and 10022, excluded item XH-OBSOLETE-4009; labelled locations
10001-10019 ('NULL' otherwise); sellable names those of 10001-10012; the
label PINEHURST LANDING is dropped from the audit stage; margin threshold 10.
"""

COST_BASE_CTE = """
s AS (SELECT * FROM inv_loc WHERE qty_on_hand <> 0 AND item_id IS NOT NULL),
p AS (
  SELECT item_id, max(moving_average_cost) AS highest_mac, max(standard_cost) AS highest_std_cost
  FROM s GROUP BY item_id
),
base AS (
  SELECT s.item_id, s.location_id,
         CAST(s.qty_on_hand - s.qty_allocated - s.qty_backordered AS DECIMAL(19,4)) AS qty_available,
         s.primary_supplier_id, m.item_desc AS description, a.name AS supplier,
         i.supplier_part_no AS supplier_part_number, s.standard_cost, s.moving_average_cost, s.stockable,
         p.highest_std_cost, p.highest_mac,
         CASE WHEN p.highest_std_cost IS NOT NULL AND p.highest_mac IS NOT NULL
                   AND p.highest_std_cost > p.highest_mac
              THEN p.highest_std_cost ELSE p.highest_mac END AS highest_cost
  FROM s
  JOIN p ON p.item_id = s.item_id
  JOIN inv_mast m ON m.inv_mast_uid = s.inv_mast_uid
  JOIN address a ON a.id = s.primary_supplier_id
  JOIN item_supplier i ON i.supplier_id = s.primary_supplier_id AND i.inv_mast_uid = s.inv_mast_uid
  WHERE s.primary_supplier_id IS NOT NULL AND s.primary_supplier_id NOT BETWEEN 130001 AND 130029
    AND s.primary_supplier_id <> 130109 AND s.location_id NOT IN (10021, 10022)
    AND s.item_id <> 'XH-OBSOLETE-4009'
)
"""

STOCK_COST_BASE_SQL = f"WITH {COST_BASE_CTE} SELECT * FROM base ORDER BY item_id, location_id"

PRICED_CTE = f"""
{COST_BASE_CTE},
priced AS (
  SELECT *,
    CAST(CASE
      WHEN supplier_part_number = 'QX-4410-7B' THEN 1 WHEN supplier_part_number = 'HV2290' THEN 2
      WHEN supplier_part_number = '770451203' THEN 3 WHEN primary_supplier_id = 130101 THEN 4
      WHEN primary_supplier_id = 130102 THEN 5 WHEN primary_supplier_id = 130103 THEN 6
      WHEN primary_supplier_id = 130104 THEN 7 WHEN primary_supplier_id = 130105 THEN 8
      WHEN primary_supplier_id = 130106 THEN 9 WHEN primary_supplier_id = 130107 THEN 10
      WHEN supplier_part_number = 'RK-CM0808' THEN 11 WHEN primary_supplier_id = 130108 THEN 12
      WHEN primary_supplier_id = 130109 THEN 13 ELSE 14 END AS INTEGER) AS rule_priority,
    CASE
      WHEN supplier_part_number = 'QX-4410-7B' THEN CAST(highest_mac AS DOUBLE) * 1.1
      WHEN supplier_part_number = 'HV2290' THEN 240.0
      WHEN supplier_part_number = '770451203' THEN 59.0
      WHEN primary_supplier_id = 130101 THEN CAST(highest_cost AS DOUBLE) / 0.75
      WHEN primary_supplier_id = 130102 THEN CAST(highest_cost AS DOUBLE) / 0.85
      WHEN primary_supplier_id IN (130103, 130104, 130105, 130106, 130107)
        THEN CAST(highest_cost AS DOUBLE) / 0.87
      WHEN supplier_part_number = 'RK-CM0808' THEN CAST(highest_cost AS DOUBLE) / 0.87
      WHEN primary_supplier_id = 130108 THEN CAST(highest_cost AS DOUBLE) / 0.87
      WHEN primary_supplier_id = 130109 THEN CAST(highest_cost AS DOUBLE) / 0.84
      ELSE CAST(highest_cost AS DOUBLE) / 0.9 END AS offer_price
  FROM base
)
"""

STOCK_OFFER_PRICE_SQL = f"""
WITH {PRICED_CTE}
SELECT item_id, location_id, primary_supplier_id, supplier_part_number, highest_mac, highest_cost,
       rule_priority, offer_price
FROM priced
"""

AUDIT_CTE = f"""
{PRICED_CTE},
labelled AS (
  SELECT priced.*, CASE WHEN priced.location_id BETWEEN 10001 AND 10019 THEN a.name ELSE 'NULL' END
         AS location_name
  FROM priced LEFT JOIN address a ON a.id = priced.location_id
),
classed AS (
  SELECT *, CASE WHEN location_name IN (SELECT name FROM address WHERE id BETWEEN 10001 AND 10012)
                 THEN 'SELLABLE STOCK' ELSE 'NO' END AS location_for_stockable
  FROM labelled
),
audit AS (
  SELECT item_id, location_id, qty_available, primary_supplier_id, description, supplier,
         supplier_part_number, standard_cost, moving_average_cost, stockable, highest_std_cost,
         highest_mac, highest_cost, location_name, offer_price, location_for_stockable,
         location_for_stockable || '-' || COALESCE(stockable, 'None') AS column3,
         offer_price - CAST(moving_average_cost AS DOUBLE) AS gm_margin,
         location_for_stockable || '-' || stockable AS concated,
         CASE WHEN location_for_stockable || '-' || stockable = 'SELLABLE STOCK-N' THEN 'Y' ELSE 'N' END AS cc,
         CASE WHEN offer_price <> 0
              THEN (offer_price - CAST(moving_average_cost AS DOUBLE)) / offer_price END AS gm_pct
  FROM classed
  WHERE location_name IS NOT NULL AND location_name <> 'PINEHURST LANDING'
),
offer AS (
  SELECT item_id, description AS item_desc, qty_available, supplier AS supplier_name, offer_price,
         location_name
  FROM audit
  WHERE cc = 'Y'
    AND (CASE WHEN cc = 'Y' THEN 'yes' WHEN gm_margin < 10 THEN 'no' ELSE 'yes' END) = 'yes'
)
"""

STOCK_PRICE_AUDIT_SQL = f"WITH {AUDIT_CTE} SELECT * FROM audit"

STOCK_OFFER_LIST_SQL = f"WITH {AUDIT_CTE} SELECT * FROM offer"

ITEM_COST_PEAKS_SQL = """
SELECT item_id, max(moving_average_cost) AS highest_mac, max(standard_cost) AS highest_std_cost,
       CASE WHEN max(standard_cost) IS NOT NULL AND max(moving_average_cost) IS NOT NULL
                 AND max(standard_cost) > max(moving_average_cost)
            THEN max(standard_cost) ELSE max(moving_average_cost) END AS highest_cost,
       CAST(SUM(qty_on_hand - qty_allocated - qty_backordered) AS DECIMAL(29,4)) AS total_qty_available,
       count(*) AS stock_rows
FROM inv_loc WHERE qty_on_hand <> 0 AND item_id IS NOT NULL
GROUP BY item_id
"""

NEGATIVE_STOCK_POSITIONS_SQL = """
SELECT s.inv_mast_uid, s.item_id, s.location_id, a.name AS location_name, m.item_desc, s.qty_on_hand,
       s.qty_allocated, s.qty_backordered,
       CAST(s.qty_on_hand - s.qty_allocated - s.qty_backordered AS DECIMAL(19,4)) AS qty_available
FROM inv_loc s
LEFT JOIN address a ON a.id = s.location_id
LEFT JOIN inv_mast m ON m.inv_mast_uid = s.inv_mast_uid
WHERE s.qty_on_hand - s.qty_allocated - s.qty_backordered < 0
"""

PRICE_RULE_COVERAGE_SQL = f"""
WITH {PRICED_CTE}
SELECT rule_priority, count(*) AS row_count, count(DISTINCT item_id) AS item_count,
       count(*) FILTER (WHERE offer_price IS NULL) AS null_price_rows,
       min(offer_price) AS min_price, max(offer_price) AS max_price
FROM priced GROUP BY rule_priority
"""

OFFER_VALUE_BY_LOCATION_SQL = f"""
WITH {AUDIT_CTE}
SELECT location_name, count(*) AS line_count, count(DISTINCT item_id) AS item_count,
       CAST(SUM(qty_available) AS DECIMAL(29,4)) AS qty_total,
       COALESCE(SUM(CAST(qty_available AS DOUBLE) * offer_price), 0.0) AS offer_value
FROM offer GROUP BY location_name
"""

MARGIN_BY_SUPPLIER_SQL = f"""
WITH {AUDIT_CTE}
SELECT primary_supplier_id, any_value(supplier) AS supplier, count(*) AS row_count,
       avg(gm_pct) AS avg_gm_pct, min(gm_margin) AS min_gm_margin,
       count(*) FILTER (WHERE gm_margin < 10) AS low_margin_rows
FROM audit GROUP BY primary_supplier_id
"""

LOW_MARGIN_STOCK_SQL = f"""
WITH {AUDIT_CTE}
SELECT item_id, location_id, location_name, supplier, offer_price, moving_average_cost, gm_margin, gm_pct
FROM audit WHERE cc = 'N' AND gm_margin < 10
"""

STOCK_VALUE_BY_LOCATION_SQL = """
WITH v AS (
  SELECT location_id,
         count(*) FILTER (WHERE qty_on_hand > 0) AS positive_rows,
         count(*) FILTER (WHERE qty_on_hand = 0) AS zero_rows,
         count(*) FILTER (WHERE qty_on_hand < 0) AS negative_rows,
         CAST(COALESCE(SUM(CASE WHEN qty_on_hand > 0 AND moving_average_cost IS NOT NULL
                                THEN qty_on_hand * moving_average_cost END), 0) AS DECIMAL(38,8)) AS on_hand_value,
         count(*) FILTER (WHERE qty_on_hand > 0 AND moving_average_cost IS NULL) AS unvalued_rows
  FROM inv_loc GROUP BY location_id
)
SELECT v.location_id, a.name AS location_name, positive_rows, zero_rows, negative_rows, on_hand_value,
       unvalued_rows
FROM v LEFT JOIN address a ON a.id = v.location_id
"""

STOCK_JOIN_LOSSES_SQL = """
WITH c AS (
  SELECT * FROM inv_loc
  WHERE qty_on_hand <> 0 AND item_id IS NOT NULL AND primary_supplier_id IS NOT NULL
    AND primary_supplier_id NOT BETWEEN 130001 AND 130029 AND primary_supplier_id <> 130109
    AND location_id NOT IN (10021, 10022) AND item_id <> 'XH-OBSOLETE-4009'
), r AS (
  SELECT CASE
      WHEN NOT EXISTS (SELECT 1 FROM inv_mast m WHERE m.inv_mast_uid = c.inv_mast_uid) THEN 'no item master'
      WHEN NOT EXISTS (SELECT 1 FROM address a WHERE a.id = c.primary_supplier_id) THEN 'no supplier'
      WHEN (SELECT count(*) FROM item_supplier i WHERE i.supplier_id = c.primary_supplier_id
            AND i.inv_mast_uid = c.inv_mast_uid) = 0 THEN 'no supplier part'
      WHEN (SELECT count(*) FROM item_supplier i WHERE i.supplier_id = c.primary_supplier_id
            AND i.inv_mast_uid = c.inv_mast_uid) > 1 THEN 'multiplied'
      ELSE 'kept once' END AS reason
  FROM c
)
SELECT reason, count(*) AS row_count FROM r GROUP BY reason
"""

STOCK_VALUE_CLASSES_SQL = """
WITH items AS (
  SELECT inv_mast_uid, CAST(SUM(CAST(qty_on_hand AS DECIMAL(18,4)) * moving_average_cost) AS DECIMAL(38,8)) AS stock_value
  FROM inv_loc WHERE qty_on_hand > 0 AND moving_average_cost IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, ROW_NUMBER() OVER w AS value_rank, SUM(stock_value) OVER w AS upto, SUM(stock_value) OVER () AS total
  FROM items WHERE stock_value > 0 WINDOW w AS (ORDER BY stock_value DESC, inv_mast_uid))
SELECT inv_mast_uid, item_id, stock_value, value_rank, CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) AS running_share,
  CASE WHEN (upto - stock_value) * 100 < total * 80 THEN 'A' WHEN (upto - stock_value) * 100 < total * 95 THEN 'B' ELSE 'C' END AS value_class
FROM ranked LEFT JOIN inv_mast USING (inv_mast_uid)"""
