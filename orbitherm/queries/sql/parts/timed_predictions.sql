-- Every stored prediction, with null for an invalid time or a value that is not finite.
SELECT craft_id,
       if(strftime(try_cast(time_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = time_text
              AND length(time_text) = 19 AND time_text >= '0001',
          try_cast(time_text AS TIMESTAMP), NULL) AS predicted_at,
       if(isfinite(predicted_value), predicted_value, NULL) AS predicted_value
FROM prior_predictions
