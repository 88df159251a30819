SELECT w.craft_id, window_no, model_name, rmse AS holdout_rmse, count(*)::INT AS n_forward,
       round(sqrt(avg(pow(intercept + slope * energy_received_sa - npwd2372, 2))), 9)
           AS forward_rmse
FROM $baseline_fits w
JOIN $preprocess_train_features f
    ON f.craft_id = w.craft_id AND bin_start > end_time AND bin_start <= end_time + INTERVAL 6 HOUR
WHERE is_winner
GROUP BY ALL
