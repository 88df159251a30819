SELECT craft_id, feature, count(*) AS n_bins,
       if(min(value) < max(value) AND min(npwd2372) < max(npwd2372),
           round(corr(value, npwd2372), 9), NULL)
           AS correlation
FROM $feature_values WHERE split = 'train' GROUP BY craft_id, feature
