WITH means AS $power_bin_means,
bins AS (
    SELECT craft_id, split,
           unnest(generate_series(min(bin_start), max(bin_start), INTERVAL 15 MINUTE)) AS bin_start
    FROM means GROUP BY craft_id, split
), points AS (
    SELECT *, if(mean IS NULL, NULL, {'t': epoch(bin_start), 'v': mean}) AS point
    FROM bins LEFT JOIN means USING (craft_id, split, bin_start)
), ends AS (
    SELECT *,
           last_value(point IGNORE NULLS) OVER (PARTITION BY craft_id, split ORDER BY bin_start)
               AS a,
           last_value(point IGNORE NULLS)
               OVER (PARTITION BY craft_id, split ORDER BY bin_start DESC) AS b
    FROM points
)
SELECT craft_id, split, bin_start, coalesce(n_samples, 0) AS n_samples,
       coalesce(mean, a.v + (b.v - a.v) * (epoch(bin_start) - a.t) / (b.t - a.t), a.v) AS npwd2372
FROM ends
