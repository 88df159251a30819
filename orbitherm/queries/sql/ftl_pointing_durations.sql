-- Between two neighbouring interval ends or bin edges, a bin is wholly covered or not at all.
WITH binned AS (
    SELECT *, unnest(range(floor(utb_ms / 900000)::BIGINT * 900000, ute_ms, 900000)) AS bin_ms
    FROM ftl WHERE utb_ms < ute_ms AND point_type IS NOT NULL
), edges AS (
    SELECT craft_id, split, bin_ms, point_type, unnest([1, -1]) AS step,
           unnest([greatest(utb_ms, bin_ms), least(ute_ms, bin_ms + 900000)]) AS ms
    FROM binned
), stretches AS (
    SELECT craft_id, split, bin_ms, point_type, sum(sum(step)) OVER in_bin AS depth,
           lead(ms) OVER in_bin - ms AS length_ms
    FROM edges GROUP BY craft_id, split, bin_ms, point_type, ms
    WINDOW in_bin AS (PARTITION BY craft_id, split, bin_ms, point_type ORDER BY ms)
)
SELECT craft_id, split, epoch_ms(bin_ms) AS bin_start, point_type,
       sum(length_ms)::BIGINT AS covered_ms
FROM stretches WHERE depth > 0 GROUP BY ALL
