-- Share of signature positions equal to the key vector's signature.
WITH p AS (SELECT list(normal ORDER BY plane_id) AS planes FROM hyperplanes),
k AS (SELECT features AS key FROM feature_vectors ORDER BY vec_id LIMIT 1),
s AS (
  SELECT v.vec_id,
         list_transform(p.planes, lambda q: CASE WHEN list_dot_product(v.features, q) > 0 THEN 1 ELSE -1 END) AS a,
         list_transform(p.planes, lambda q: CASE WHEN list_dot_product(k.key, q) > 0 THEN 1 ELSE -1 END) AS b
  FROM feature_vectors v, p, k
)
SELECT vec_id, list_sum(list_transform(list_zip(a, b), lambda z: CASE WHEN z[1] = z[2] THEN 1 ELSE 0 END)) / len(a)::DOUBLE AS agreement FROM s
