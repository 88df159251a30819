WITH telemetry AS (
    SELECT craft_id, min(bin_start)::DATE AS telemetry_start, max(bin_start)::DATE AS telemetry_end,
           count(*) AS n_bins
    FROM $preprocess_train_features GROUP BY craft_id
), predictions AS (
    SELECT craft_id, min(predicted_at)::DATE AS prediction_start,
           max(predicted_at)::DATE AS prediction_end,
           count(predicted_at) AS n_predictions, count(*) FILTER (predicted_at IS NULL) AS n_invalid
    FROM $timed_predictions GROUP BY craft_id
)
SELECT * REPLACE (
    coalesce(n_bins, 0) AS n_bins, coalesce(n_predictions, 0) AS n_predictions,
    coalesce(n_invalid, 0) AS n_invalid
)
FROM telemetry FULL JOIN predictions USING (craft_id)
