-- The feature tables in long form, one row per bin and feature.
SELECT craft_id, split, bin_start, npwd2372, unnest($feature_names) AS feature,
       unnest(range(88)) AS feature_no,
       unnest(
           [sa, sx, sy, sz]
           || [energy_received_sa, energy_received_sx, energy_received_sy, energy_received_sz]
           || (dmop_group_counts || evtf_keyword_counts || ftl_pointing_counts)::DOUBLE[]
           || [sunmars_km, earth_range_km, sun_earth_deg, eclipse_min]
       ) AS value
FROM $filled_features
