-- Score every training row with weights (0.5, 1.0, 2.0) and intercept 0.25.
SELECT row_id, 0.5 * features[1] + 1.0 * features[2] + 2.0 * features[3] + 0.25 AS prediction FROM training_rows
