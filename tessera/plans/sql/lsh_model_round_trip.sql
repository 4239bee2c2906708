-- Signature of every vector under the stored planes, in plane order.
WITH p AS (SELECT list(normal ORDER BY plane_id) AS planes FROM hyperplanes)
SELECT v.vec_id, CAST(list_transform(p.planes, lambda q: CASE WHEN list_dot_product(v.features, q) > 0 THEN 1 ELSE -1 END) AS INTEGER[]) AS signature FROM feature_vectors v, p
