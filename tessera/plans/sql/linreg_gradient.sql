-- Mean squared-error gradient at theta = (1, 1, 1, 1), intercept last.
WITH r AS (
  SELECT features[1] AS a, features[2] AS b, features[3] AS c,
         features[1] + features[2] + features[3] + 1.0 - label AS e
  FROM training_rows WHERE label IS NOT NULL
)
SELECT 1 AS position, avg(2 * a * e) AS value FROM r
UNION ALL SELECT 2, avg(2 * b * e) FROM r
UNION ALL SELECT 3, avg(2 * c * e) FROM r
UNION ALL SELECT 4, avg(2 * e) FROM r
