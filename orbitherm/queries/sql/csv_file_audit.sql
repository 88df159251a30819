WITH contents AS (
    SELECT file_id, header, count(*) - 1 AS n FROM $csv_lines GROUP BY ALL
), placed AS (
    SELECT *, [list_position(header, c) FOR c IN declared IF list_contains(header, c)] AS places
    FROM csv_files JOIN $feed_columns USING (feed) LEFT JOIN contents USING (file_id)
)
SELECT file_id,
       CASE WHEN body IS NULL THEN 'absent' WHEN n IS NULL THEN 'empty'
            WHEN n = 0 THEN 'header_only' ELSE 'has_data' END AS status,
       coalesce(n, 0) AS n_data_lines,
       if(n IS NULL, NULL, concat_ws('', array_to_string(
           list_sort([c FOR c IN declared IF NOT list_contains(header, c)]), ',')))
               AS lacking_columns,
       if(n IS NULL, NULL, concat_ws('', array_to_string(
           list_sort(list_distinct([c FOR c IN header IF NOT list_contains(declared, c)])), ',')))
               AS extra_columns,
       if(n IS NULL, NULL, places != list_sort(places)) AS reordered
FROM placed
