-- Moments of valid star ratings per hotel and posting month.
WITH r AS (SELECT hotel_id, CAST(date_trunc('month', posted_at) AS DATE) AS month,
  CASE WHEN regexp_full_match(rating, '[0-9]+') THEN TRY_CAST(rating AS INTEGER) END AS stars FROM hotel_reviews WHERE posted_at IS NOT NULL)
SELECT hotel_id, month, CAST(count(stars) AS BIGINT) AS n, avg(stars::DOUBLE) AS mean, var_pop(stars::DOUBLE) AS var_pop FROM r GROUP BY hotel_id, month
