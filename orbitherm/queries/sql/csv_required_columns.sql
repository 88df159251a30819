WITH required AS (
    SELECT craft_id, split, feed, unnest(declared[1:n_required]) AS name
    FROM (SELECT DISTINCT craft_id, split FROM csv_files)
    JOIN $feed_columns ON feed != 'power' OR split = 'train'
), present AS (
    SELECT DISTINCT craft_id, split, feed, unnest(header) AS name, true AS found
    FROM $csv_lines WHERE is_header
)
SELECT craft_id, split,
       coalesce(string_agg(feed || '.' || name, ',' ORDER BY feed, name) FILTER (found IS NULL),
           '') AS lacking,
       (count(*) - count(found))::INT AS n_lacking, count(*) = count(found) AS ready
FROM required LEFT JOIN present USING (craft_id, split, feed, name)
GROUP BY craft_id, split
