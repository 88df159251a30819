WITH winners AS (
    SELECT *, model_name IS DISTINCT FROM lag(model_name)
               OVER (PARTITION BY craft_id ORDER BY window_no)
               AS opens
    FROM $baseline_fits WHERE is_winner
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY craft_id ORDER BY window_no))::INT AS run_no
    FROM winners
), runs AS (
    SELECT craft_id, run_no, model_name, min(start_time) AS start_time, max(end_time) AS end_time,
           count(*) AS n_windows, arg_min(intercept, window_no) AS intercept,
           arg_min(slope, window_no) AS slope, arg_min(rmse, window_no) AS rmse,
           arg_max(numbered.rmse, window_no) AS last_rmse
    FROM numbered GROUP BY craft_id, run_no, model_name
)
SELECT * EXCLUDE (last_rmse),
       coalesce(lead(rmse) OVER (PARTITION BY craft_id ORDER BY run_no), last_rmse) AS ref_rmse
FROM runs
