SELECT file_id, line_no, reason, bad_column, raw_line FROM $csv_checked_lines
WHERE reason IS NOT NULL
