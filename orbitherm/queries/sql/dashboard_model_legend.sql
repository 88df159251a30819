SELECT craft_id, model_name, model_name || ' Change' AS legend_text,
       (row_number() OVER (PARTITION BY craft_id ORDER BY min(entry_no)))::INT AS place,
       count(*) AS n_markers
FROM $metadata_entries WHERE start_time IS NOT NULL AND model_name IS NOT NULL
GROUP BY craft_id, model_name
