WITH loaded AS (
    SELECT *, [
        CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(ms) END
        FOR ms IN [time_ms, if(feed = 'ftl', try_cast(cells['ute_ms'] AS BIGINT), NULL)]
    ] AS times
    FROM $csv_checked_lines WHERE feed IN ('dmop', 'evtf', 'ftl') AND reason IS NULL
)
SELECT file_id, feed, craft_id, split, times[1] AS begin_time, times[2] AS end_time,
       cells[CASE feed WHEN 'dmop' THEN 'subsystem' WHEN 'evtf' THEN 'description'
           ELSE 'point_type' END]
           AS text_value,
       if(feed = 'ftl', lower(cells['flagcomms']) = 'true', NULL) AS flagcomms
FROM loaded
