-- Moments of valid prices per room type (8th field from the right).
WITH s AS (SELECT string_split(trim(value, chr(9)), ',') AS f FROM listing_lines),
p AS (SELECT f[-8] AS room_type, CASE WHEN regexp_full_match(f[-7], '[0-9]+') THEN TRY_CAST(f[-7] AS BIGINT) END AS price FROM s WHERE len(f) >= 8)
SELECT room_type, CAST(count(price) AS BIGINT) AS n, avg(price::DOUBLE) AS mean, var_pop(price::DOUBLE) AS var_pop
FROM p WHERE price IS NOT NULL GROUP BY room_type
