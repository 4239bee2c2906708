WITH phrases AS (
  SELECT unnest(['quiet room with a view', 'dirty bathroom and rude staff', 'parking near the airport']) AS phrase
), texts AS (
  SELECT review_id, NULL AS phrase, review AS body FROM hotel_reviews WHERE review IS NOT NULL
  UNION ALL SELECT NULL, phrase, phrase FROM phrases
), tokens AS (
  SELECT review_id, phrase, unnest(string_split(regexp_replace(
    translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^a-z0-9]+', ' ', 'g'), ' ')) AS token FROM texts
), counted AS (
  SELECT review_id, phrase, token, count(*) AS tf FROM tokens
  WHERE length(token) > 1 OR regexp_full_match(token, '[0-9]') GROUP BY ALL
), idf AS (
  SELECT token, ln(((SELECT count(review) FROM hotel_reviews) + 1) / (count(*) + 1)) AS idf
  FROM counted WHERE phrase IS NULL GROUP BY token
), weighted AS (
  SELECT review_id, phrase, token, tf * idf AS w FROM counted JOIN idf USING (token)
), norms AS (
  SELECT review_id, phrase, sqrt(sum(w * w)) AS norm FROM weighted GROUP BY ALL
), dots AS (
  SELECT p.phrase, d.review_id, sum(p.w * d.w) AS dot FROM weighted p JOIN weighted d USING (token)
  WHERE p.phrase IS NOT NULL AND d.phrase IS NULL GROUP BY ALL HAVING sum(p.w * d.w) > 0
), scored AS (
  SELECT dots.phrase, dots.review_id, round(dot / (n.norm * q.norm), 6) AS score
  FROM dots JOIN norms n ON n.phrase IS NULL AND n.review_id = dots.review_id JOIN norms q ON q.phrase = dots.phrase
)
SELECT phrase, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, review_id)::INT AS rank, review_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
