SELECT * EXCLUDE (split) FROM $filled_features WHERE split = 'train'
