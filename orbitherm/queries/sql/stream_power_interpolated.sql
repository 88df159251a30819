SELECT craft_id, split, bin_start, n_samples > 0 AS measured, npwd2372 FROM $power_interpolated
