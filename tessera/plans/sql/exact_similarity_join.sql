-- Every ordered pair of vectors closer than 0.5, self pairs included.
WITH d AS (
  SELECT a.vec_id AS vec_id_a, b.vec_id AS vec_id_b,
         sqrt(list_sum(list_transform(list_zip(a.features, b.features), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS distance
  FROM feature_vectors a, feature_vectors b
)
SELECT * FROM d WHERE distance < 0.5
