WITH members AS (
    SELECT w.craft_id, window_no, bin_start, n_rows,
           (row_number() OVER (PARTITION BY w.craft_id, window_no ORDER BY bin_start) - 1)::INT
               AS pos
    FROM $training_windows w
    JOIN $preprocess_train_features f
        ON f.craft_id = w.craft_id AND f.bin_start BETWEEN start_time AND end_time
    WHERE n_rows >= 2
)
SELECT craft_id, window_no, bin_start, pos,
       list_contains($holdout_positions[n_rows], pos) AS is_holdout
FROM members
