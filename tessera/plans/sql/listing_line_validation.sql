-- Status of every line: short, bad_price or valid.
WITH s AS (SELECT line_id, source_file, string_split(trim(value, chr(9)), ',') AS f FROM listing_lines)
SELECT line_id, source_file,
       CASE WHEN len(f) < 7 THEN 'short' WHEN (CASE WHEN len(f) >= 7 AND regexp_full_match(f[-7], '[0-9]+') THEN TRY_CAST(f[-7] AS BIGINT) END) IS NULL THEN 'bad_price' ELSE 'valid' END AS status
FROM s
