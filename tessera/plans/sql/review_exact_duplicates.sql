-- Reviews whose exact text occurs more than once, with the smallest id of the group.
WITH g AS (
  SELECT review, min(review_id) AS canonical_id, count(*) AS n_copies
  FROM hotel_reviews WHERE review IS NOT NULL GROUP BY review HAVING count(*) > 1
)
SELECT r.review_id, g.canonical_id, CAST(g.n_copies AS BIGINT) AS n_copies
FROM hotel_reviews r JOIN g ON r.review = g.review
