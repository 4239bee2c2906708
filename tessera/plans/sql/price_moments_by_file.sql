-- Moments of valid prices per export file, files without prices included.
WITH s AS (SELECT source_file, string_split(trim(value, chr(9)), ',') AS f FROM listing_lines),
p AS (SELECT source_file, CASE WHEN len(f) >= 7 AND regexp_full_match(f[-7], '[0-9]+') THEN TRY_CAST(f[-7] AS BIGINT) END AS price FROM s)
SELECT source_file, CAST(count(price) AS BIGINT) AS n, avg(price::DOUBLE) AS mean, var_pop(price::DOUBLE) AS var_pop
FROM p GROUP BY source_file
