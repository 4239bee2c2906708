-- Distinct prices of each listing in export-time order.
WITH s AS (SELECT line_id, exported_at, string_split(trim(value, chr(9)), ',') AS f FROM listing_lines),
r AS (SELECT line_id, exported_at, CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
  CASE WHEN regexp_full_match(f[-7], '[0-9]+') THEN TRY_CAST(f[-7] AS BIGINT) END AS price FROM s WHERE len(f) >= 16),
d AS (SELECT id, exported_at, price, max(line_id) AS line_id FROM r WHERE id IS NOT NULL GROUP BY id, exported_at, price)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY exported_at, line_id) AS INTEGER) AS pos, exported_at, price, line_id FROM d
