WITH bins AS (
    SELECT craft_id, split, time_bucket(INTERVAL 15 MINUTE, epoch_ms(ut_ms)) AS bin_start,
           list(substr(subsystem, 1, 4)) AS given
    FROM dmop WHERE ut_ms IS NOT NULL AND subsystem IS NOT NULL GROUP BY ALL
)
SELECT craft_id, split, bin_start,
       [len([g FOR g IN given IF g = listed]) FOR listed IN $command_groups]
           || [list_has_all(given, pair)::BIGINT FOR pair IN $command_pairs] AS counts
FROM bins
