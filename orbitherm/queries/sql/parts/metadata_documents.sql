-- Each craft's entries; null unless its document is a JSON array of objects.
WITH arrays AS (
    SELECT craft_id, CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY' THEN body -> '$[*]' END
               AS items
    FROM prior_metadata
)
SELECT craft_id, if(len([i FOR i IN items IF json_type(i) != 'OBJECT']) = 0, items, NULL) AS entries
FROM arrays
