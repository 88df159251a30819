WITH bins AS (
    SELECT *, sum(n_samples) OVER (PARTITION BY craft_id, split ORDER BY bin_start) AS n_before,
           sum(n_samples) OVER (PARTITION BY craft_id, split) AS n_all
    FROM $power_interpolated
)
SELECT craft_id, split, min(bin_start) AS gap_start, max(bin_start) + INTERVAL 15 MINUTE AS gap_end,
       count(*) AS n_bins,
       CASE WHEN n_all = 0 THEN 'whole' WHEN n_before = 0 THEN 'leading'
            WHEN n_before = n_all THEN 'trailing' ELSE 'inner' END AS kind
FROM bins WHERE n_samples = 0 GROUP BY craft_id, split, n_before, n_all
