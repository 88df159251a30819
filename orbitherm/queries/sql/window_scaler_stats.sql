SELECT craft_id, window_no, feature, count(*)::INT AS n_fit,
       if(min(value) = max(value), min(value), favg(value)) AS fit_mean,
       if(min(value) = max(value), 1, stddev_pop(value)) AS fit_scale
FROM $window_holdout_split JOIN $feature_values USING (craft_id, bin_start)
WHERE split = 'train' AND NOT is_holdout
GROUP BY craft_id, window_no, feature
