SELECT craft_id, entry_no, model_name,
       strftime(start_time, '2000-%m-%d %X')::TIMESTAMP AS calendar_start,
       strftime(end_time, '2000-%m-%d %X')::TIMESTAMP AS calendar_end
FROM $metadata_entries WHERE start_time IS NOT NULL
