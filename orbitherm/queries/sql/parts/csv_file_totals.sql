SELECT file_id, f.feed, f.split, f.craft_id, body IS NULL AS absent,
       count(line_no) - count(reason) AS rows_loaded, count(reason) AS rows_rejected,
       sum(len([c FOR c IN declared IF cells[c] IS NULL])) FILTER (reason IS NULL) AS null_cells,
       min(time_ms) AS first_ms, max(time_ms) AS last_ms
FROM csv_files f LEFT JOIN $csv_checked_lines USING (file_id)
WHERE f.feed IN (SELECT feed FROM $feed_columns)
GROUP BY ALL
