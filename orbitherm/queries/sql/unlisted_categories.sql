WITH categories AS (
    SELECT 'dmop' AS feed, craft_id, split, substr(subsystem, 1, 4) AS category FROM dmop
    UNION ALL SELECT 'ftl', craft_id, split, point_type FROM ftl
)
SELECT feed, split, category, count(*) AS n_rows, count(DISTINCT craft_id) AS n_craft
FROM categories
WHERE NOT list_contains(if(feed = 'dmop', $command_groups, $pointing_types), category)
GROUP BY ALL
