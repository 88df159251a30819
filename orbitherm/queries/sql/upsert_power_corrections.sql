WITH samples AS (
    SELECT craft_id, split, ut_ms, if(isfinite(COLUMNS('npwd')), COLUMNS('npwd'), NULL), received_at
    FROM power_samples WHERE ut_ms IS NOT NULL
)
SELECT * FROM samples
QUALIFY 1 = row_number() OVER (
    PARTITION BY craft_id, split, ut_ms
    ORDER BY received_at DESC, npwd2372 DESC, npwd9104 DESC, npwd9230 DESC, npwd9517 DESC
)
