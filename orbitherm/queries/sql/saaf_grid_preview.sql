SELECT craft_id, split,
       (row_number() OVER (PARTITION BY craft_id, split ORDER BY bin_start))::INT AS row_no,
       bin_start, sa, sx, sy, sz, count(*) OVER (PARTITION BY craft_id, split) AS n_bins
FROM $saaf_bin_means QUALIFY row_no <= 5
