SELECT craft_id, count(*) AS n_predictions, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss)) AS mae, avg(miss) AS bias
FROM $prediction_errors GROUP BY craft_id
