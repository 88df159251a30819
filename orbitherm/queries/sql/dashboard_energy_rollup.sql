SELECT craft_id, right(feature, 2) AS angle, grain,
       date_trunc(grain, bin_start)::DATE AS period_start,
       count(*) AS n_bins, min(value) AS min_energy, avg(value) AS mean_energy,
       max(value) AS max_energy,
       arg_min(value, bin_start) AS first_energy, arg_max(value, bin_start) AS last_energy
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM $feature_values)
WHERE split = 'train' AND starts_with(feature, 'energy_received')
GROUP BY ALL
