-- Mean squared error of the given model over labelled rows.
SELECT CAST(count(*) AS BIGINT) AS n,
       avg(power(label - (0.5 * features[1] + 1.0 * features[2] + 2.0 * features[3] + 0.25), 2)) AS mse
FROM training_rows WHERE label IS NOT NULL
