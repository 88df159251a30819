WITH intervals AS (
    SELECT craft_id, split, time_bucket(INTERVAL 15 MINUTE, epoch_ms(utb_ms)) AS bin_start,
           list(point_type) AS given
    FROM ftl WHERE utb_ms IS NOT NULL GROUP BY ALL
), bins AS (
    SELECT craft_id, split,
           unnest(generate_series(min(bin_start), max(bin_start), INTERVAL 15 MINUTE)) AS bin_start
    FROM intervals GROUP BY craft_id, split
)
SELECT craft_id, split, bin_start,
       [coalesce(len([t FOR t IN given IF t = listed]), 0) FOR listed IN $pointing_types] AS counts
FROM bins LEFT JOIN intervals USING (craft_id, split, bin_start)
