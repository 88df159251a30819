SELECT * EXCLUDE (split, npwd2372) FROM $filled_features WHERE split = 'test'
