-- Raw count of each token per review.
WITH d AS (SELECT review_id, unnest(list_filter(string_split(regexp_replace(trim(translate(review, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '), '[^a-z0-9]+', ' ', 'g'), ' '), lambda t: length(t) > 1 OR regexp_full_match(t, '[0-9]'))) AS token FROM hotel_reviews WHERE review IS NOT NULL)
SELECT review_id, token, CAST(count(*) AS BIGINT) AS tf FROM d GROUP BY ALL
