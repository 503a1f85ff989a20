"""Reference SQL (DuckDB dialect) for the transfer networks: reachability by recursion."""

TRANSFER_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE h AS (
  SELECT DISTINCT from_location_id AS a, to_location_id AS b FROM transfer_hdr
  WHERE delete_flag <> 'Y' AND complete_flag <> 'Y'
), e AS (
  SELECT a, b FROM h UNION SELECT b, a FROM h
), v AS (
  SELECT a AS id FROM e UNION SELECT b FROM e
), reach(id, r) AS (
  SELECT id, id FROM v
  UNION
  SELECT reach.id, e.b FROM reach JOIN e ON e.a = reach.r
), comp AS (
  SELECT id, min(r) AS component_id FROM reach GROUP BY id
)
SELECT id AS location_id, component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size
FROM comp
"""
