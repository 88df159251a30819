WITH energies AS (
    SELECT *, (max(bin_start) OVER (PARTITION BY craft_id))::DATE AS last_date
    FROM $feature_values WHERE split = 'train' AND starts_with(feature, 'energy_received')
)
SELECT request_id,
       CASE WHEN angle NOT IN ('sa', 'sx', 'sy', 'sz') THEN 'bad_angle'
            WHEN count(value) = 0 THEN 'empty' ELSE 'ok' END AS status,
       count(value) AS n_bins, min(value) AS min_energy, avg(value) AS mean_energy,
       max(value) AS max_energy
FROM view_requests r
LEFT JOIN energies e
    ON e.craft_id = r.craft_id AND feature = 'energy_received_' || coalesce(angle, 'sa')
    AND bin_start BETWEEN coalesce(start_date, bin_start) AND coalesce(end_date, last_date)
GROUP BY request_id, angle
