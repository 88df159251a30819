WITH means AS (
    SELECT craft_id, split, time_bucket(INTERVAL 15 MINUTE, epoch_ms(ut_ms)) AS bin_start,
           avg(sa) FILTER (isfinite(sa)) AS sa, avg(sx) FILTER (isfinite(sx)) AS sx,
           avg(sy) FILTER (isfinite(sy)) AS sy, avg(sz) FILTER (isfinite(sz)) AS sz
    FROM saaf WHERE ut_ms IS NOT NULL GROUP BY ALL
), bins AS (
    SELECT craft_id, split,
           unnest(generate_series(min(bin_start), max(bin_start), INTERVAL 15 MINUTE)) AS bin_start
    FROM means GROUP BY craft_id, split
)
SELECT *, cos(radians(sa)) AS cos_sa, cos(radians(sx)) AS cos_sx,
       cos(radians(sy)) AS cos_sy, cos(radians(sz)) AS cos_sz
FROM bins LEFT JOIN means USING (craft_id, split, bin_start)
