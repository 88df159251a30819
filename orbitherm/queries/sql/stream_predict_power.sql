SELECT craft_id, bin_start, run_no, intercept + slope * energy.energy_received_sa AS predicted_value
FROM $routed_baseline_runs JOIN $stream_energy_received AS energy USING (craft_id, bin_start)
WHERE split = 'test' AND energy.energy_received_sa IS NOT NULL
