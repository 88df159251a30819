WITH old AS (
    WITH $on_time_feeds SELECT * FROM $feature_values
), changed AS (
    SELECT craft_id, bin_start, if(count(old.value) = 0, 'inserted', 'updated') AS change_kind
    FROM $feature_values AS new LEFT JOIN old USING (craft_id, split, bin_start, feature)
    WHERE split = 'train'
      AND (old.value IS NULL
           OR abs(new.value - old.value) > 1e-9 * greatest(1, abs(old.value))
           OR abs(new.npwd2372 - old.npwd2372) > 1e-9 * greatest(1, abs(old.npwd2372)))
    GROUP BY craft_id, bin_start
)
SELECT * FROM changed JOIN $preprocess_train_features USING (craft_id, bin_start)
