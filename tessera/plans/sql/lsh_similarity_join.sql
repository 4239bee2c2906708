-- Ordered pairs closer than 0.5 that agree in at least one signature position.
WITH p AS (SELECT list(normal ORDER BY plane_id) AS planes FROM hyperplanes),
s AS (SELECT v.vec_id, v.features, list_transform(p.planes, lambda q: CASE WHEN list_dot_product(v.features, q) > 0 THEN 1 ELSE -1 END) AS sig FROM feature_vectors v, p),
d AS (
  SELECT a.vec_id AS vec_id_a, b.vec_id AS vec_id_b,
         sqrt(list_sum(list_transform(list_zip(a.features, b.features), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS distance,
         list_bool_or(list_transform(list_zip(a.sig, b.sig), lambda z: z[1] = z[2])) AS shared
  FROM s a, s b
)
SELECT vec_id_a, vec_id_b, distance FROM d WHERE distance < 0.5 AND shared
