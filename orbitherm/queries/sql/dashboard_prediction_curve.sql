SELECT craft_id, predicted_at, strftime(predicted_at, '2000-%m-%d %X')::TIMESTAMP AS calendar_time,
       predicted_value
FROM $timed_predictions
QUALIFY predicted_at <= (max(predicted_at) OVER (PARTITION BY craft_id))::DATE
