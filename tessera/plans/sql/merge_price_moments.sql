-- Count, mean and population variance of all valid prices.
WITH s AS (SELECT string_split(trim(value, chr(9)), ',') AS f FROM listing_lines),
p AS (SELECT CASE WHEN len(f) >= 7 AND regexp_full_match(f[-7], '[0-9]+') THEN TRY_CAST(f[-7] AS BIGINT) END AS price FROM s)
SELECT CAST(count(price) AS BIGINT) AS n, avg(price::DOUBLE) AS mean, var_pop(price::DOUBLE) AS var_pop FROM p
