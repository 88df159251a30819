SELECT feed, split, craft_id, count(*) AS files_listed, count(*) FILTER (absent) AS files_absent,
       sum(rows_loaded)::BIGINT AS rows_loaded, sum(rows_rejected)::BIGINT AS rows_rejected,
       coalesce(sum(null_cells), 0)::BIGINT AS null_cells, min(first_ms) AS first_ms,
       max(last_ms) AS last_ms
FROM $csv_file_totals GROUP BY feed, split, craft_id
