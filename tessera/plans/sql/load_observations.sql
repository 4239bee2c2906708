-- Observation rows whose x1, x2 and y are all present and finite.
SELECT obs_id, x1, x2, y FROM observations
WHERE isfinite(x1) AND isfinite(x2) AND isfinite(y)
