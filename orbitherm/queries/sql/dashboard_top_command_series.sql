SELECT craft_id, bin_start, command, place, n
FROM $chart_command_counts JOIN $dashboard_top_commands USING (craft_id, command)
WHERE bin_start <= last_date
