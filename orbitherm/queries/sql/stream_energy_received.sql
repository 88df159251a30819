SELECT *
FROM (
    SELECT craft_id, split, time_bucket(INTERVAL 15 MINUTE, epoch_ms(ut_ms)) AS bin_start,
           count(*) AS n_rows
    FROM saaf GROUP BY ALL
)
JOIN $solar_energy_received USING (craft_id, split, bin_start)
