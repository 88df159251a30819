WITH lines AS $csv_lines,
names AS (
    SELECT DISTINCT craft_id, feed, split, unnest(header) AS column_name FROM lines WHERE is_header
), sizes AS (
    SELECT craft_id, feed, split,
           count(*) FILTER (NOT is_header AND len(fields) = len(header)) AS n_rows
    FROM lines GROUP BY ALL
)
SELECT craft_id, feed, split, column_name,
       CASE WHEN n_rows = 0 THEN 'TEXT'
            WHEN count(cell) = n_rows AND bool_and(fits_bigint) THEN 'BIGINT'
            WHEN count(cell) = n_rows AND bool_and(fits_boolean) THEN 'BOOLEAN'
            WHEN coalesce(bool_and(fits_double), true) THEN 'DOUBLE PRECISION'
            ELSE 'TEXT' END AS sql_type,
       n_rows, n_rows - count(cell) AS n_missing
FROM names JOIN sizes USING (craft_id, feed, split)
LEFT JOIN $csv_cells USING (craft_id, feed, split, column_name)
GROUP BY craft_id, feed, split, column_name, n_rows
