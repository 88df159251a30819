WITH events AS (
    SELECT craft_id, split, time_bucket(INTERVAL 15 MINUTE, epoch_ms(ut_ms)) AS bin_start,
           list(description) AS given
    FROM evtf WHERE ut_ms IS NOT NULL GROUP BY ALL
), bins AS (
    SELECT craft_id, split,
           unnest(generate_series(min(bin_start), max(bin_start), INTERVAL 15 MINUTE)) AS bin_start
    FROM events GROUP BY craft_id, split
)
SELECT craft_id, split, bin_start,
       [coalesce(len([d FOR d IN given IF contains(d, word)]), 0) FOR word IN $event_keywords]
           AS counts
FROM bins LEFT JOIN events USING (craft_id, split, bin_start)
