SELECT craft_id, split, time_bucket(INTERVAL 15 MINUTE, epoch_ms(ut_ms)) AS bin_start,
       substr(subsystem, 1, 4) AS command_group, count(DISTINCT (ut_ms, subsystem)) AS n_commands
FROM dmop WHERE ut_ms IS NOT NULL AND subsystem IS NOT NULL GROUP BY ALL
