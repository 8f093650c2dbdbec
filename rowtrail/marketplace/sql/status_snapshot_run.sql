WITH stored AS (
    SELECT h.*, h.valid_to IS NOT DISTINCT FROM TIMESTAMP '9999-12-31 23:59:59.999' AS is_open,
        is_open AND s.id IS NOT NULL AND s.status IS DISTINCT FROM h.status AS closes
    FROM status_history h LEFT JOIN accepted_status_source s ON s.id = h.id
)
SELECT scd_id, id, status, updated_at, row_updated_at, valid_from,
    if(closes, TIMESTAMP '2023-03-01 12:00:00', valid_to)::VARCHAR AS valid_to
FROM stored
UNION ALL
SELECT md5(id || '|2023-03-01 12:00:00') AS new_id, id, status, updated_at,
    TIMESTAMP '2023-03-01 12:00:00', TIMESTAMP '2023-03-01 12:00:00', '9999-12-31 23:59:59.999'
FROM accepted_status_source s
WHERE (NOT EXISTS (FROM stored h WHERE h.id = s.id AND is_open) OR EXISTS (FROM stored h WHERE h.id = s.id AND closes))
    AND new_id NOT IN (SELECT scd_id FROM stored)
