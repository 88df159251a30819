WITH residuals AS (
    SELECT craft_id, bin_start, mean - predicted_value AS residual
    FROM $predict_with_baselines JOIN $power_bin_means USING (craft_id, bin_start)
    WHERE split = 'test' AND n_samples > 0
), deviations AS (
    SELECT *, residual - median(residual) OVER (PARTITION BY craft_id) AS deviation FROM residuals
), anomalous AS (
    SELECT *, if(deviation > 0, 'high', 'low') AS direction FROM deviations
    QUALIFY abs(deviation) > 3 * 1.4826 * median(abs(deviation)) OVER (PARTITION BY craft_id) + 1e-9
), numbered AS (
    SELECT *, epoch(bin_start) / 900
              - row_number() OVER (PARTITION BY craft_id, direction ORDER BY bin_start) AS episode
    FROM anomalous
)
SELECT craft_id, min(bin_start) AS start_time, max(bin_start) + INTERVAL 15 MINUTE AS end_time,
       direction, count(*) AS n_bins, avg(residual) AS mean_residual,
       max(abs(deviation)) AS peak_deviation
FROM numbered GROUP BY craft_id, direction, episode
