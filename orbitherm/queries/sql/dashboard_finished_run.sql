WITH counts AS (
    FROM $chart_command_counts WHERE bin_start BETWEEN '2010-01-01' AND '2012-03-01'
), top_commands AS (
    SELECT craft_id, command FROM counts GROUP BY craft_id, command
    QUALIFY row_number() OVER (PARTITION BY craft_id ORDER BY sum(n) DESC, command) <= 10
), points(craft_id, chart, label, point_time, value) AS (
    SELECT craft_id, 'energy', 'Energy Received (SY)', bin_start, energy_received_sy
    FROM $preprocess_train_features WHERE bin_start BETWEEN '2010-01-01' AND '2012-03-01'
    UNION ALL
    SELECT craft_id, 'commands', command, bin_start, n
    FROM counts JOIN top_commands USING (craft_id, command)
    UNION ALL
    SELECT craft_id, 'prediction', 'Predicted', bin_start, predicted_value
    FROM $predict_with_baselines WHERE bin_start BETWEEN '2015-01-01' AND '2016-02-29'
    UNION ALL
    SELECT craft_id, 'change', model_name || ' Change', start_time, NULL
    FROM $train_window_baselines
)
SELECT craft_id, chart, label, point_time,
       if(chart IN ('prediction', 'change'), strftime(point_time, '2000-%m-%d %X')::TIMESTAMP,
          point_time) AS axis_time,
       value
FROM points
