-- Ten vocabulary tokens with the largest summed TF-IDF per hotel.
WITH d AS (SELECT review_id, hotel_id, list_filter(string_split(regexp_replace(trim(translate(review, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '), '[^a-z0-9]+', ' ', 'g'), ' '), lambda t: length(t) > 1 OR regexp_full_match(t, '[0-9]')) AS tl FROM hotel_reviews WHERE review IS NOT NULL),
n AS (SELECT count(*) AS n FROM d),
dfs AS (SELECT token, count(*) AS df FROM (SELECT review_id, unnest(list_distinct(tl)) AS token FROM d) GROUP BY token),
vocab AS (SELECT token, df, ln((n.n + 1.0) / (df + 1.0)) AS idf FROM dfs, n ORDER BY df DESC, token LIMIT 100),
occ AS (SELECT hotel_id, unnest(tl) AS token FROM d),
s AS (SELECT hotel_id, token, count(*) * any_value(idf) AS score FROM occ JOIN vocab USING (token) GROUP BY hotel_id, token),
r AS (SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY score DESC, token) AS rank FROM s WHERE score > 0)
SELECT hotel_id, token, CAST(rank AS INTEGER) AS rank, score FROM r WHERE rank <= 10
