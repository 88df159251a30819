SELECT craft_id, split, bin_start, $evtf_keyword_counts_by_name FROM $packed_event_counts
