-- Each test bin with the closed-form run that predicts it.
SELECT craft_id, bin_start, energy_received_sa, run_no, model_name, intercept, slope
FROM $preprocess_test_features JOIN $train_window_baselines USING (craft_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY craft_id, bin_start
    ORDER BY strftime(start_time, '%m-%d %X') <= strftime(bin_start, '%m-%d %X') DESC,
             strftime(start_time, '%m-%d %X') DESC, run_no DESC
)
