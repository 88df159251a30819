WITH loaded AS (
    SELECT craft_id, split, cells, time_bucket(INTERVAL 15 MINUTE, epoch_ms(time_ms)) AS bin_start
    FROM $csv_checked_lines WHERE feed = 'ftl' AND time_ms IS NOT NULL
), bins AS (
    SELECT craft_id, split,
           unnest(generate_series(min(bin_start), max(bin_start), INTERVAL 15 MINUTE)) AS bin_start
    FROM loaded GROUP BY craft_id, split
), cells AS (
    SELECT craft_id, split, column_name, bin_start, try_cast(cells[column_name] AS DOUBLE) AS value
    FROM bins JOIN $csv_infer_column_types USING (craft_id, split)
    LEFT JOIN loaded USING (craft_id, split, bin_start)
    WHERE feed = 'ftl' AND sql_type IN ('BIGINT', 'DOUBLE PRECISION')
      AND column_name NOT IN ('utb_ms', 'ute_ms', 'point_type', 'flagcomms')
)
SELECT craft_id, split, column_name, bin_start,
       coalesce(sum(value) FILTER (isfinite(value)), 0) AS total
FROM cells GROUP BY ALL
