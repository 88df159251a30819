-- The fields of the data lines that have as many as their header, and the types that they fit.
WITH cells AS (
    SELECT *, generate_subscripts(fields, 1) AS place, unnest(header) AS column_name,
           nullif(nullif(unnest(fields), ''), 'NaN') AS cell
    FROM $csv_lines WHERE NOT is_header AND len(fields) = len(header)
)
SELECT file_id, craft_id, feed, split, line_no, place, column_name, cell,
       regexp_full_match(cell, '[+-]?[0-9]+')
           AND (cell IS NULL OR try_cast(cell AS BIGINT) IS NOT NULL)
           AS fits_bigint,
       regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS fits_double,
       lower(cell) IN ('true', 'false') AS fits_boolean
FROM cells WHERE list_position(header, column_name) = place
