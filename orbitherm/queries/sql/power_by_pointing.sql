WITH intervals AS (
    SELECT craft_id, split, utb_ms AS ut_ms, ute_ms, point_type
    FROM ftl WHERE utb_ms < ute_ms AND point_type IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY craft_id, split, utb_ms ORDER BY ute_ms DESC, point_type) = 1
)
SELECT craft_id, split, if(ut_ms < ute_ms, point_type, '(none)') AS point_type,
       count(*) AS n_samples,
       avg(npwd2372) AS mean_power, max(npwd2372) AS max_power
FROM power_samples ASOF LEFT JOIN intervals USING (craft_id, split, ut_ms)
WHERE ut_ms IS NOT NULL AND isfinite(npwd2372)
GROUP BY 1, 2, 3
