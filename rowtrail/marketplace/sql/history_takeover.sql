WITH stored AS (
    SELECT * REPLACE (if(valid_to > TIMESTAMP '2023-03-01 12:00:00', NULL, valid_to) AS valid_to),
        lead(valid_from) OVER (PARTITION BY list_id ORDER BY valid_from, scd_id) AS next_from
    FROM listing_history WHERE list_id IS NOT NULL AND valid_from <= TIMESTAMP '2023-03-01 12:00:00'
), repaired AS (
    SELECT * EXCLUDE (next_from) REPLACE (
        CASE
            WHEN next_from IS NOT NULL AND (valid_to IS NULL OR valid_to NOT BETWEEN valid_from AND next_from) THEN next_from
            WHEN valid_to < valid_from THEN valid_from
            ELSE valid_to
        END AS valid_to
    )
    FROM stored
), sightings AS (
    SELECT *, 0 AS side FROM repaired WHERE valid_to IS NULL
    UNION ALL
    SELECT md5(list_id || '|' || extracted_at),
        list_id || '-' || strftime(timezone('America/Montreal', timezone('UTC', extracted_at)), '%Y%m%d%H%M%S'),
        list_id, seller_id, event_id, total_price, md5(coalesce(total_price::VARCHAR, '_null_')),
        extracted_at, extracted_at, NULL, 1
    FROM accepted_listing_extracts
    WHERE extracted_at > TIMESTAMP '2023-03-01 12:00:00'
), starts AS (
    FROM sightings
    QUALIFY [seller_id, event_id]
        IS DISTINCT FROM lag([seller_id, event_id]) OVER (PARTITION BY list_id ORDER BY side, valid_from)
)
FROM repaired WHERE valid_to IS NOT NULL
UNION ALL
SELECT * EXCLUDE (side) REPLACE (lead(valid_from) OVER (PARTITION BY list_id ORDER BY side, valid_from) AS valid_to)
FROM starts
