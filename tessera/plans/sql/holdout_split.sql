-- First floor(0.7 n) complete rows in obs_id order train, the rest test.
WITH c AS (SELECT obs_id FROM observations WHERE isfinite(x1) AND isfinite(x2) AND isfinite(y)),
r AS (SELECT obs_id, row_number() OVER (ORDER BY obs_id) AS pos, count(*) OVER () AS n FROM c)
SELECT obs_id, CASE WHEN pos <= floor(0.7::DOUBLE * n) THEN 'train' ELSE 'test' END AS split FROM r
