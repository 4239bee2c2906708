-- Moments of valid star ratings per hotel.
WITH r AS (SELECT hotel_id, CASE WHEN regexp_full_match(rating, '[0-9]+') THEN TRY_CAST(rating AS INTEGER) END AS stars FROM hotel_reviews)
SELECT hotel_id, CAST(count(stars) AS BIGINT) AS n, avg(stars::DOUBLE) AS mean, var_pop(stars::DOUBLE) AS var_pop FROM r GROUP BY hotel_id
