SELECT craft_id, split, bin_start,
       2e17 * cos_sa / nullif(sunmars_km * sunmars_km, 0) AS energy_received_sa,
       2e17 * cos_sx / nullif(sunmars_km * sunmars_km, 0) AS energy_received_sx,
       2e17 * cos_sy / nullif(sunmars_km * sunmars_km, 0) AS energy_received_sy,
       2e17 * cos_sz / nullif(sunmars_km * sunmars_km, 0) AS energy_received_sz
FROM $saaf_bin_means LEFT JOIN $ltdata_asof_grid USING (craft_id, split, bin_start)
