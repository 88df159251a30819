SELECT craft_id, split, time_bucket(INTERVAL 15 MINUTE, epoch_ms(ut_ms)) AS bin_start,
       count(*) AS n_samples, avg(npwd2372) AS mean_power, max(npwd2372) AS max_power
FROM power_samples
WHERE isfinite(npwd2372) AND received_at <= epoch_ms(ut_ms) + INTERVAL 24 HOUR
GROUP BY ALL
