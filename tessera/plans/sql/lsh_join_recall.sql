-- True close pairs (a <> b), those sharing a signature position, and the share found.
WITH p AS (SELECT list(normal ORDER BY plane_id) AS planes FROM hyperplanes),
s AS (SELECT v.vec_id, v.features, list_transform(p.planes, lambda q: CASE WHEN list_dot_product(v.features, q) > 0 THEN 1 ELSE -1 END) AS sig FROM feature_vectors v, p),
d AS (
  SELECT sqrt(list_sum(list_transform(list_zip(a.features, b.features), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS distance,
         list_bool_or(list_transform(list_zip(a.sig, b.sig), lambda z: z[1] = z[2])) AS shared
  FROM s a, s b WHERE a.vec_id <> b.vec_id
), t AS (SELECT count(*) AS true_pairs, count(*) FILTER (WHERE shared) AS found_pairs FROM d WHERE distance < 0.5)
SELECT CAST(true_pairs AS BIGINT) AS true_pairs, CAST(found_pairs AS BIGINT) AS found_pairs,
       CASE WHEN true_pairs > 0 THEN found_pairs / true_pairs::DOUBLE END AS recall FROM t
