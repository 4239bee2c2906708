-- Ten nearest vectors among those sharing a signature position with the key.
WITH p AS (SELECT list(normal ORDER BY plane_id) AS planes FROM hyperplanes),
k AS (SELECT features AS key FROM feature_vectors ORDER BY vec_id LIMIT 1),
s AS (
  SELECT v.vec_id,
         sqrt(list_sum(list_transform(list_zip(v.features, k.key), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS distance,
         list_transform(p.planes, lambda q: CASE WHEN list_dot_product(v.features, q) > 0 THEN 1 ELSE -1 END) AS a,
         list_transform(p.planes, lambda q: CASE WHEN list_dot_product(k.key, q) > 0 THEN 1 ELSE -1 END) AS b
  FROM feature_vectors v, p, k
)
SELECT vec_id, distance FROM s WHERE list_bool_or(list_transform(list_zip(a, b), lambda z: z[1] = z[2]))
ORDER BY distance, vec_id LIMIT 10
