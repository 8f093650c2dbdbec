WITH open_rows AS (
    FROM status_history WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59.999'
), changes AS (
    FROM accepted_status_source s
    WHERE (NOT EXISTS (FROM open_rows h WHERE h.id = s.id)
            OR EXISTS (FROM open_rows h WHERE h.id = s.id AND h.status IS DISTINCT FROM s.status))
        AND s.updated_at IS NOT NULL
        AND NOT EXISTS (FROM status_history h WHERE h.id = s.id AND h.valid_from >= s.updated_at)
)
SELECT h.id, h.status, h.updated_at, h.valid_from,
    CASE
        WHEN h.valid_to IS DISTINCT FROM TIMESTAMP '9999-12-31 23:59:59.999' THEN h.valid_to
        WHEN c.id IS NOT NULL AND c.status IS DISTINCT FROM h.status THEN c.updated_at
        WHEN NOT EXISTS (FROM status_source s WHERE s.id = h.id) THEN TIMESTAMP '2023-03-01 12:00:00'
        ELSE h.valid_to
    END::VARCHAR AS valid_to
FROM status_history h LEFT JOIN changes c ON c.id = h.id
UNION ALL
SELECT id, status, updated_at, updated_at, '9999-12-31 23:59:59.999' FROM changes
