-- All blocks side by side, before the final fill. The target is null after its last measured bin.
WITH target AS (
    SELECT craft_id, split, bin_start,
           if(sum(n_samples) OVER (PARTITION BY craft_id ORDER BY bin_start DESC) > 0, npwd2372,
               NULL)
               AS npwd2372
    FROM $power_interpolated WHERE split = 'train'
)
SELECT * EXCLUDE (cos_sa, cos_sx, cos_sy, cos_sz, source_ms)
FROM $saaf_bin_means
FULL JOIN $solar_energy_received USING (craft_id, split, bin_start)
FULL JOIN (SELECT * RENAME (counts AS dmop_group_counts) FROM $packed_command_counts)
    USING (craft_id, split, bin_start)
FULL JOIN (SELECT * RENAME (counts AS evtf_keyword_counts) FROM $packed_event_counts)
    USING (craft_id, split, bin_start)
FULL JOIN (SELECT * RENAME (counts AS ftl_pointing_counts) FROM $packed_pointing_counts)
    USING (craft_id, split, bin_start)
FULL JOIN $ltdata_asof_grid USING (craft_id, split, bin_start)
FULL JOIN target USING (craft_id, split, bin_start)
