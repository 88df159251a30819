SELECT substr(subsystem, 1, 4) AS command_group, substr(subsystem, 5) AS command,
       count(*) AS n_rows,
       count(DISTINCT craft_id) AS n_craft, epoch_ms(min(ut_ms)) AS first_time,
       epoch_ms(max(ut_ms)) AS last_time
FROM dmop WHERE subsystem IS NOT NULL GROUP BY ALL
