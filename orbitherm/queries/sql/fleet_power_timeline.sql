WITH samples AS (
    SELECT * FROM power_samples
), timeline AS (
    WITH power_samples AS (SELECT * REPLACE (0 AS craft_id, '' AS split) FROM samples)
    SELECT * FROM $power_interpolated
), craft AS (
    SELECT bin_start, count(DISTINCT craft_id) AS n_craft
    FROM $power_bin_means WHERE n_samples > 0 GROUP BY ALL
)
SELECT bin_start, n_samples, coalesce(n_craft, 0) AS n_craft, npwd2372
FROM timeline LEFT JOIN craft USING (bin_start)
