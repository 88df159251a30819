WITH predicted AS (
    SELECT craft_id, time_bucket(INTERVAL 15 MINUTE, predicted_at) AS bin_start,
           avg(predicted_value) AS prediction
    FROM $timed_predictions GROUP BY ALL
)
SELECT craft_id, bin_start::DATE AS bin_date, count(*) AS n_bins,
       sqrt(avg(pow(prediction - mean, 2))) AS rmse, max(abs(prediction - mean)) AS max_abs_error
FROM predicted JOIN $power_bin_means USING (craft_id, bin_start)
WHERE split = 'test' AND prediction - mean IS NOT NULL
GROUP BY ALL
