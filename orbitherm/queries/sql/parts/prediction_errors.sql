WITH predicted AS (
    SELECT craft_id, predicted_at, time_bucket(INTERVAL 15 MINUTE, predicted_at) AS bin_start,
           'test' AS split, avg(predicted_value) AS prediction
    FROM $timed_predictions WHERE predicted_at IS NOT NULL AND predicted_value IS NOT NULL
    GROUP BY ALL
)
SELECT craft_id, predicted_at, prediction - mean AS miss
FROM predicted LEFT JOIN $power_bin_means USING (craft_id, split, bin_start)
