SELECT craft_id, split, bin_start, $dmop_group_counts_by_name FROM $packed_command_counts
