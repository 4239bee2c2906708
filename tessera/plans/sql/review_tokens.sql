-- Kept tokens with their 1-based position.
WITH d AS (SELECT review_id, list_filter(string_split(regexp_replace(trim(translate(review, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '), '[^a-z0-9]+', ' ', 'g'), ' '), lambda t: length(t) > 1 OR regexp_full_match(t, '[0-9]')) AS tl FROM hotel_reviews WHERE review IS NOT NULL)
SELECT review_id, CAST(generate_subscripts(tl, 1) AS INTEGER) AS pos, unnest(tl) AS token FROM d
