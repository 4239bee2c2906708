SELECT query_id, vec_id, list_distance(q.features, v.features) AS distance
FROM query_vectors q, feature_vectors v
WHERE list_distance(q.features, v.features) < 0.5
