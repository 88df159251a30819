SELECT craft_id, make_date(2000, month(bin_start), day(bin_start)) AS calendar_date,
       count(DISTINCT year(bin_start))::INT AS n_years,
       count(*) FILTER (split = 'train') AS train_bins,
       avg(npwd2372) FILTER (split = 'train') AS train_mean,
       count(*) FILTER (split = 'test') AS test_bins,
       avg(npwd2372) FILTER (split = 'test') AS test_mean
FROM $power_interpolated WHERE npwd2372 IS NOT NULL AND split IN ('train', 'test') GROUP BY ALL
