-- Ten vectors nearest to the key vector, ties by id.
WITH k AS (SELECT features AS key FROM feature_vectors ORDER BY vec_id LIMIT 1),
d AS (SELECT v.vec_id, sqrt(list_sum(list_transform(list_zip(v.features, k.key), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS distance FROM feature_vectors v, k)
SELECT vec_id, distance FROM d ORDER BY distance, vec_id LIMIT 10
