WITH stored AS (
    SELECT h.*, h.valid_to IS NULL AS is_open,
        is_open AND s.list_id IS NOT NULL AND [s.seller_id, s.event_id] IS DISTINCT FROM [h.seller_id, h.event_id] AS closes
    FROM listing_history h LEFT JOIN accepted_listing_source s ON s.list_id = h.list_id
)
SELECT * EXCLUDE (is_open, closes) REPLACE (if(closes, TIMESTAMP '2023-03-01 12:00:00', valid_to) AS valid_to) FROM stored
UNION ALL
SELECT md5(list_id || '|2023-03-01 12:00:00') AS new_id, list_id || '-20230301070000', s.*,
    md5(coalesce(total_price::VARCHAR, '_null_')), TIMESTAMP '2023-03-01 12:00:00', TIMESTAMP '2023-03-01 12:00:00', NULL
FROM accepted_listing_source s
WHERE new_id NOT IN (SELECT scd_id FROM stored) AND (
    NOT EXISTS (FROM stored h WHERE h.list_id = s.list_id AND is_open)
    OR EXISTS (FROM stored h WHERE h.list_id = s.list_id AND closes)
)
