-- The loaded CSV rows stand in for the six feed tables.
WITH loaded AS MATERIALIZED (
    SELECT craft_id, split, feed, time_ms AS ut_ms, cells FROM $csv_checked_lines
    WHERE reason IS NULL
), saaf AS (
    SELECT *, cells['sa']::DOUBLE AS sa, cells['sx']::DOUBLE AS sx,
           cells['sy']::DOUBLE AS sy, cells['sz']::DOUBLE AS sz
    FROM loaded WHERE feed = 'saaf'
), dmop AS (
    SELECT *, cells['subsystem'] AS subsystem FROM loaded WHERE feed = 'dmop'
), ftl AS (
    SELECT *, ut_ms AS utb_ms, cells['point_type'] AS point_type FROM loaded WHERE feed = 'ftl'
), evtf AS (
    SELECT *, cells['description'] AS description FROM loaded WHERE feed = 'evtf'
), ltdata AS (
    SELECT *, cells['sunmars_km']::DOUBLE AS sunmars_km,
           cells['earth_range_km']::DOUBLE AS earth_range_km,
           cells['sun_earth_deg']::DOUBLE AS sun_earth_deg,
           cells['eclipse_min']::DOUBLE AS eclipse_min
    FROM loaded WHERE feed = 'ltdata'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY craft_id, split, ut_ms
        ORDER BY sunmars_km DESC, earth_range_km DESC, sun_earth_deg DESC, eclipse_min DESC
    )
), power_samples AS (
    SELECT *, cells['npwd2372']::DOUBLE AS npwd2372 FROM loaded WHERE feed = 'power'
)
SELECT craft_id, bin_start, predicted_value
FROM $predict_with_baselines
WHERE craft_id IN (
    SELECT craft_id FROM $csv_lines
    WHERE feed = 'power' AND split = 'train' AND list_contains(header, 'npwd2372')
)
