SELECT features.* REPLACE (coalesce(counts, repeat([0::BIGINT], 38)) AS dmop_group_counts)
FROM $preprocess_train_features AS features
LEFT JOIN (SELECT * FROM $packed_command_counts WHERE split = 'train') USING (craft_id, bin_start)
