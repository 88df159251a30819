WITH carried AS (
    SELECT craft_id, split, bin_start,
           last_value(COLUMNS(* EXCLUDE (craft_id, split, bin_start)) IGNORE NULLS)
               OVER (PARTITION BY craft_id, split ORDER BY bin_start)
    FROM $merged_blocks
)
SELECT craft_id, split, bin_start,
       coalesce(COLUMNS('^(energy_received_)?s[axyz]$'), 0),
       coalesce(dmop_group_counts, repeat([0::BIGINT], 38)) AS dmop_group_counts,
       coalesce(evtf_keyword_counts, repeat([0::BIGINT], 20)) AS evtf_keyword_counts,
       coalesce(ftl_pointing_counts, repeat([0::BIGINT], 18)) AS ftl_pointing_counts,
       coalesce(COLUMNS(['sunmars_km', 'earth_range_km', 'sun_earth_deg', 'eclipse_min',
           'npwd2372']), 0)
FROM carried
