SELECT craft_id, split, time_bucket(INTERVAL 15 MINUTE, epoch_ms(ut_ms)) AS bin_start,
       count(*) FILTER (isfinite(npwd2372)) AS n_samples,
       avg(npwd2372) FILTER (isfinite(npwd2372)) AS mean
FROM power_samples WHERE ut_ms IS NOT NULL GROUP BY ALL
