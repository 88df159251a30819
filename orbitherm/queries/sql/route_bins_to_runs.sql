SELECT craft_id, bin_start, entry_no, model_name, file_path,
       strftime(start_time, '%m-%d %X') > strftime(bin_start, '%m-%d %X') AS wrapped
FROM $preprocess_test_features
LEFT JOIN (SELECT * FROM $metadata_entries WHERE start_time IS NOT NULL) USING (craft_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY craft_id, bin_start
    ORDER BY wrapped, strftime(start_time, '%m-%d %X') DESC, start_time DESC, entry_no DESC
)
