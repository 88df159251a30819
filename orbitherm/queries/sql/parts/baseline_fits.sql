-- The three closed-form candidates of every window, with their coefficients and errors.
WITH members AS (
    SELECT craft_id, window_no, bin_start, is_holdout, energy_received_sa AS x, npwd2372 AS y
    FROM $window_holdout_split JOIN $preprocess_train_features USING (craft_id, bin_start)
), fits AS (
    SELECT craft_id, window_no, avg(x) AS mean_x, avg(y) AS mean_y, arg_max(y, bin_start) AS last_y,
           if(min(x) = max(x), 0, regr_slope(y, x)) AS b
    FROM members WHERE NOT is_holdout GROUP BY craft_id, window_no
), lines AS (
    SELECT craft_id, window_no, 1 AS priority, 'mean' AS model_name, mean_y AS intercept, 0 AS slope
    FROM fits
    UNION ALL SELECT craft_id, window_no, 2, 'ols', mean_y - b * mean_x, b FROM fits
    UNION ALL SELECT craft_id, window_no, 3, 'last', last_y, 0 FROM fits
), scored AS (
    SELECT lines.*, round(sqrt(avg(pow(intercept + slope * x - y, 2))), 9) AS rmse
    FROM lines JOIN members USING (craft_id, window_no) WHERE is_holdout GROUP BY ALL
)
SELECT scored.*, start_time, end_time,
       row_number() OVER (PARTITION BY craft_id, window_no ORDER BY rmse, priority) = 1 AS is_winner
FROM scored JOIN $training_windows USING (craft_id, window_no)
