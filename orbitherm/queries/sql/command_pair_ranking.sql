WITH present AS (
    SELECT DISTINCT craft_id, time_bucket(INTERVAL 15 MINUTE, epoch_ms(ut_ms)) AS bin_start,
           substr(subsystem, 1, 4) AS name
    FROM dmop WHERE split = 'train' AND length(subsystem) >= 4
), pairs AS (
    SELECT craft_id, a.name AS group_a, b.name AS group_b, count(*) AS n_bins
    FROM present a JOIN present b USING (craft_id, bin_start) WHERE a.name < b.name GROUP BY ALL
)
SELECT craft_id,
       (row_number() OVER (PARTITION BY craft_id ORDER BY n_bins DESC, group_a, group_b))::INT
           AS place,
       group_a, group_b, n_bins
FROM pairs QUALIFY place <= 5
