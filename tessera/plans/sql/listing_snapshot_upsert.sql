-- Latest record per listing id, ties to the larger line id.
WITH s AS (
  SELECT line_id, exported_at, string_split(regexp_replace(trim(value, chr(9)), '\r$', ''), ',') AS f
  FROM listing_lines
), r AS (
  SELECT line_id, exported_at,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
         CASE WHEN regexp_full_match(f[-7], '[0-9]+') THEN TRY_CAST(f[-7] AS BIGINT) END AS price,
         CASE WHEN regexp_full_match(f[-1], '[0-9]+') THEN TRY_CAST(f[-1] AS BIGINT) END AS availability_365
  FROM s WHERE len(f) >= 16
), k AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, line_id DESC) AS rn
  FROM r WHERE id IS NOT NULL
)
SELECT id, line_id, exported_at, price, availability_365 FROM k WHERE rn = 1
