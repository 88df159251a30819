WITH cells AS $feature_values,
train AS (
    SELECT craft_id, feature, min(value) AS low, max(value) AS high,
           if(low = high, low, favg(value)) AS train_mean,
           if(low = high, 1, stddev_pop(value)) AS train_scale
    FROM cells WHERE split = 'train' GROUP BY craft_id, feature
)
SELECT craft_id, feature, train_mean, train_scale,
       if(min(value) = max(value), min(value), favg(value)) AS test_mean,
       round((test_mean - train_mean) / train_scale, 9) AS shift,
       count(*) FILTER (value < low - 1e-9 OR value > high + 1e-9) AS n_outside
FROM train JOIN cells USING (craft_id, feature) WHERE split = 'test'
GROUP BY craft_id, feature, train_mean, train_scale
