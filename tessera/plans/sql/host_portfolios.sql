WITH lines AS (
  SELECT line_id, exported_at, string_split(trim(value, chr(9)), ',') AS f FROM listing_lines
), records AS (
  SELECT line_id, exported_at, CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS id,
         CASE WHEN regexp_full_match(f[-7], '[0-9]+') THEN try_cast(f[-7] AS BIGINT) END AS price
  FROM lines WHERE len(f) >= 16
), latest AS (
  SELECT * FROM records WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, line_id DESC) = 1
)
SELECT host_id, count(*) AS n_listings, count(price) AS n_priced, avg(price) AS mean_price
FROM latest LEFT JOIN listing_hosts ON listing_id = id GROUP BY host_id
