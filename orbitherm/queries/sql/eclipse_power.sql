WITH marks AS (
    SELECT craft_id, split, ut_ms, 'start' AS kind FROM evtf
    WHERE contains(description, 'MAR_UMBRA_START')
    UNION SELECT craft_id, split, ut_ms, 'end' FROM evtf
    WHERE contains(description, 'MAR_UMBRA_END')
), eclipses AS (
    SELECT craft_id, split, ut_ms AS start_ms, lead(ut_ms) OVER in_order AS end_ms
    FROM marks WHERE ut_ms IS NOT NULL
    WINDOW in_order AS (PARTITION BY craft_id, split ORDER BY ut_ms, kind)
    QUALIFY kind = 'start' AND lead(kind) OVER in_order = 'end'
)
SELECT e.craft_id, e.split, epoch_ms(start_ms) AS start_time, epoch_ms(end_ms) AS end_time,
       count(npwd2372) AS n_samples, avg(npwd2372) AS mean_power
FROM eclipses e
LEFT JOIN power_samples p
    ON p.craft_id = e.craft_id AND p.split = e.split AND ut_ms >= start_ms AND ut_ms < end_ms
    AND isfinite(npwd2372)
GROUP BY ALL
