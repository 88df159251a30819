WITH cells AS (
    SELECT craft_id, bin_start, unnest($feature_names || ['npwd2372']) AS column_name,
           unnest(
               [sa, sx, sy, sz]
               || [energy_received_sa, energy_received_sx, energy_received_sy, energy_received_sz]
               || repeat([dmop_group_counts[1]::DOUBLE], 38)
                   || repeat([evtf_keyword_counts[1]::DOUBLE], 20)
               || repeat([ftl_pointing_counts[1]::DOUBLE], 18)
               || [sunmars_km, earth_range_km, sun_earth_deg, eclipse_min, npwd2372]
           ) AS value
    FROM $merged_blocks WHERE split = 'train'
), numbered AS (
    SELECT *, count(value) OVER (PARTITION BY craft_id, column_name ORDER BY bin_start) AS value_no
    FROM cells
), stretches AS (
    SELECT craft_id, column_name, value_no, count(*) - count(value) AS n_filled FROM numbered
    GROUP BY ALL
)
SELECT craft_id, column_name, max(value_no) AS n_own,
       sum(if(value_no > 0, n_filled, 0))::BIGINT AS n_carried,
       sum(if(value_no = 0, n_filled, 0))::BIGINT AS n_zeroed,
       max(if(value_no > 0, n_filled, 0)) AS longest_carry
FROM stretches GROUP BY ALL
