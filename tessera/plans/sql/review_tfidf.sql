-- TF-IDF of vocabulary tokens per review, long form.
WITH d AS (SELECT review_id, list_filter(string_split(regexp_replace(trim(translate(review, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '), '[^a-z0-9]+', ' ', 'g'), ' '), lambda t: length(t) > 1 OR regexp_full_match(t, '[0-9]')) AS tl FROM hotel_reviews WHERE review IS NOT NULL),
n AS (SELECT count(*) AS n FROM d),
dfs AS (SELECT token, count(*) AS df FROM (SELECT review_id, unnest(list_distinct(tl)) AS token FROM d) GROUP BY token),
vocab AS (SELECT token, df, ln((n.n + 1.0) / (df + 1.0)) AS idf, row_number() OVER (ORDER BY df DESC, token) - 1 AS idx
          FROM dfs, n ORDER BY df DESC, token LIMIT 100),
tf AS (SELECT review_id, token, count(*) AS tf FROM (SELECT review_id, unnest(tl) AS token FROM d) GROUP BY ALL)
SELECT tf.review_id, tf.token, tf.tf * vocab.idf AS tf_idf FROM tf JOIN vocab USING (token)
