WITH orbit AS (
    SELECT DISTINCT craft_id, split, epoch_ms(ut_ms) AS bin_start, ut_ms AS source_ms,
           if(isfinite(sunmars_km), sunmars_km, NULL) AS sunmars_km,
           if(isfinite(earth_range_km), earth_range_km, NULL) AS earth_range_km,
           if(isfinite(sun_earth_deg), sun_earth_deg, NULL) AS sun_earth_deg,
           if(isfinite(eclipse_min), eclipse_min, NULL) AS eclipse_min
    FROM ltdata WHERE ut_ms IS NOT NULL
), bins AS (
    SELECT craft_id, split,
           unnest(generate_series(
               time_bucket(INTERVAL 15 MINUTE, min(bin_start)), max(bin_start), INTERVAL 15 MINUTE
           )) AS bin_start
    FROM orbit GROUP BY craft_id, split
)
SELECT * FROM bins ASOF LEFT JOIN orbit USING (craft_id, split, bin_start)
