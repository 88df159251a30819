SELECT craft_id, bin_start, run_no, model_name,
       intercept + slope * energy_received_sa AS predicted_value
FROM $routed_baseline_runs
