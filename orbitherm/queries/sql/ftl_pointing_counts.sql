SELECT craft_id, split, bin_start, $ftl_pointing_counts_by_name FROM $packed_pointing_counts
