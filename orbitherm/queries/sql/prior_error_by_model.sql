WITH routed AS (
    SELECT *
    FROM $prediction_errors
    LEFT JOIN (SELECT * FROM $metadata_entries WHERE start_time IS NOT NULL) USING (craft_id)
    WHERE miss IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY craft_id, predicted_at
        ORDER BY strftime(start_time, '%m-%d %X') > strftime(predicted_at, '%m-%d %X'),
                 strftime(start_time, '%m-%d %X') DESC, start_time DESC, entry_no DESC
    )
)
SELECT coalesce(model_name, 'unknown') AS model_name, count(DISTINCT craft_id) AS n_craft,
       count(*) AS n_scored, sqrt(avg(miss * miss)) AS rmse, avg(routed.rmse) AS claimed_rmse
FROM routed GROUP BY 1
