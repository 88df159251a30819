SELECT craft_id, window_no, model_name, start_time, rmse, is_winner FROM $baseline_fits
