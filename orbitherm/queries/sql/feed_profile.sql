WITH all_rows AS (
    SELECT 'saaf' AS feed, craft_id, split, epoch_ms(ut_ms) AS t, received_at FROM saaf
    UNION ALL SELECT 'dmop', craft_id, split, epoch_ms(ut_ms), received_at FROM dmop
    UNION ALL SELECT 'ftl', craft_id, split, epoch_ms(utb_ms), received_at FROM ftl
    UNION ALL SELECT 'evtf', craft_id, split, epoch_ms(ut_ms), received_at FROM evtf
    UNION ALL SELECT 'ltdata', craft_id, split, epoch_ms(ut_ms), received_at FROM ltdata
    UNION ALL SELECT 'power', craft_id, split, epoch_ms(ut_ms), received_at FROM power_samples
)
SELECT feed, craft_id, split, count(*) AS n_rows, count(*) - count(t) AS n_timeless,
       count(DISTINCT t) AS n_distinct_times,
       count(*) FILTER (received_at > t + INTERVAL 24 HOUR) AS n_late,
       min(t) AS first_time, max(t) AS last_time, count(DISTINCT bin_start) AS bins_occupied,
       coalesce(date_diff('minute', min(bin_start), max(bin_start)) // 15 + 1, 0) AS bins_spanned
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, t) AS bin_start FROM all_rows)
GROUP BY ALL
