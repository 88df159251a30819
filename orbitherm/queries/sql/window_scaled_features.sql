WITH cells AS (
    SELECT *, if(is_holdout, NULL, value) AS fit
    FROM $window_holdout_split JOIN $feature_values USING (craft_id, bin_start)
    WHERE split = 'train'
), scaled AS (
    SELECT *, if(min(fit) OVER own = max(fit) OVER own, value - min(fit) OVER own,
                 (value - favg(fit) OVER own) / stddev_pop(fit) OVER own) AS z
    FROM cells WINDOW own AS (PARTITION BY craft_id, window_no, feature_no)
), vectors AS (
    SELECT craft_id, window_no, bin_start, is_holdout, npwd2372,
           [if(abs(f.z) < 1e-9, 0, f.z) FOR f IN list_sort(list({'no': feature_no, 'z': z}))] AS x
    FROM scaled GROUP BY craft_id, window_no, bin_start, is_holdout, npwd2372
)
SELECT craft_id, window_no, bin_start, is_holdout, x[1] AS sa, x[2] AS sx, x[3] AS sy, x[4] AS sz,
       x[5] AS energy_received_sa, x[6] AS energy_received_sx,
       x[7] AS energy_received_sy, x[8] AS energy_received_sz,
       x[9:46] AS dmop_group_counts, x[47:66] AS evtf_keyword_counts,
       x[67:84] AS ftl_pointing_counts,
       x[85] AS sunmars_km, x[86] AS earth_range_km, x[87] AS sun_earth_deg, x[88] AS eclipse_min,
       npwd2372
FROM vectors
