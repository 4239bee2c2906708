-- Valid unsigned-integer prices, the 7th comma field from the right.
WITH s AS (SELECT line_id, string_split(trim(value, chr(9)), ',') AS f FROM listing_lines),
p AS (SELECT line_id, CASE WHEN len(f) >= 7 AND regexp_full_match(f[-7], '[0-9]+') THEN TRY_CAST(f[-7] AS BIGINT) END AS price FROM s)
SELECT line_id, price FROM p WHERE price IS NOT NULL
