SELECT file_id, rows_loaded, rows_rejected, first_ms, last_ms FROM $csv_file_totals
