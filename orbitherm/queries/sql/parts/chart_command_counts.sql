-- The 40 columns of the command chart in long form, with each craft's default end date.
SELECT craft_id, bin_start, feature AS command, value::BIGINT AS n,
       (max(bin_start) OVER (PARTITION BY craft_id))::DATE AS last_date
FROM $feature_values
WHERE split = 'train' AND regexp_full_match(feature, 'cmd_.*|pair_.*|evt_los|evt_aos')
