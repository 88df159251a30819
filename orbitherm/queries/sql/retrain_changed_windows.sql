WITH old AS (
    WITH $on_time_feeds SELECT * FROM $window_baseline_scores WHERE is_winner
), new AS (
    SELECT * FROM $window_baseline_scores WHERE is_winner
)
SELECT craft_id, start_time,
       CASE WHEN old.model_name IS NULL THEN 'added' WHEN new.model_name IS NULL THEN 'removed'
            WHEN old.model_name = new.model_name THEN 'kept' ELSE 'switched' END AS change_kind,
       old.model_name AS old_model, old.rmse AS old_rmse, new.model_name AS new_model,
       new.rmse AS new_rmse
FROM old FULL JOIN new USING (craft_id, start_time)
