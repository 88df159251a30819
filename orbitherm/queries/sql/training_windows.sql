WITH features AS $preprocess_train_features,
starts AS (
    SELECT craft_id,
           unnest(generate_series(
               min(bin_start), max(bin_start) - INTERVAL 7 HOUR, INTERVAL 6 HOUR
           )) AS start_time
    FROM features GROUP BY craft_id
), windows AS (
    SELECT craft_id, (row_number() OVER (PARTITION BY craft_id ORDER BY start_time) - 1)::INT
               AS window_no,
           start_time, start_time + INTERVAL 7 HOUR AS end_time
    FROM starts
), sized AS (
    SELECT w.*, count(f.bin_start)::INT AS n_rows
    FROM windows w
    LEFT JOIN features f ON f.craft_id = w.craft_id AND f.bin_start BETWEEN start_time AND end_time
    GROUP BY ALL
)
SELECT *, n_rows - ceil(n_rows / 5)::INT AS n_fit, ceil(n_rows / 5)::INT AS n_holdout FROM sized
