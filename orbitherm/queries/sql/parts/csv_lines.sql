-- Every non-empty line with its fields, and the header of its file.
WITH lines AS (
    SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) AS line_no, unnest(lines) AS raw_line
    FROM (
        SELECT file_id, craft_id, feed, split, regexp_split_to_array(body, '\r?\n') AS lines
        FROM csv_files
    )
), fielded AS (
    SELECT *, [
        replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
            || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
        FOR field IN regexp_extract_all(',' || raw_line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
    ] AS fields
    FROM lines WHERE raw_line != ''
)
SELECT *, first(fields) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header
FROM fielded WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
