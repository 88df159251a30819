-- The data lines of the six feeds with their cells by name, and why they cannot be loaded.
WITH checked AS (
    SELECT file_id, line_no, map(list(column_name), list(cell)) AS cells,
           string_agg(column_name || '=' || cell, ';' ORDER BY column_name)
               FILTER (NOT list_contains(declared, column_name)) AS extras,
           arg_min(column_name, place) FILTER (list_contains(declared, column_name) AND NOT CASE
               WHEN column_name IN ('subsystem', 'description', 'point_type') THEN true
               WHEN column_name = 'flagcomms' THEN fits_boolean
               WHEN ends_with(column_name, '_ms') THEN fits_bigint
               ELSE fits_double
           END) AS bad_column
    FROM $csv_cells JOIN $feed_columns USING (feed) GROUP BY file_id, line_no
)
SELECT file_id, craft_id, feed, split, line_no, raw_line, cells, extras, declared, bad_column,
       CASE WHEN len(fields) != len(header) THEN 'field_count'
            WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason,
       if(reason IS NULL, try_cast(cells[declared[1]] AS BIGINT), NULL) AS time_ms
FROM $csv_lines JOIN $feed_columns USING (feed) LEFT JOIN checked USING (file_id, line_no)
WHERE NOT is_header
