-- Moments of valid prices per neighbourhood group (12th field from the right).
WITH s AS (SELECT string_split(trim(value, chr(9)), ',') AS f FROM listing_lines),
p AS (SELECT CASE WHEN len(f) >= 12 THEN f[-12] END AS neighbourhood_group, CASE WHEN len(f) >= 7 AND regexp_full_match(f[-7], '[0-9]+') THEN TRY_CAST(f[-7] AS BIGINT) END AS price FROM s)
SELECT neighbourhood_group, CAST(count(price) AS BIGINT) AS n, avg(price::DOUBLE) AS mean, var_pop(price::DOUBLE) AS var_pop
FROM p WHERE neighbourhood_group IS NOT NULL AND price IS NOT NULL GROUP BY neighbourhood_group
