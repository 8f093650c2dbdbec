WITH versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY list_id ORDER BY valid_from, scd_id) AS next_from,
        CASE
            WHEN next_from IS NOT NULL AND (valid_to IS NULL OR valid_to > next_from OR valid_to < valid_from) THEN next_from
            WHEN valid_to < valid_from THEN valid_from
            ELSE valid_to
        END AS sound_to
    FROM listing_history WHERE list_id IS NOT NULL
)
SELECT scd_id, list_id, valid_from, sound_to AS valid_to, sound_to IS DISTINCT FROM versions.valid_to AS repaired
FROM versions
