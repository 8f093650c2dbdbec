WITH open_rows AS (
    FROM listing_history WHERE valid_to IS NULL
), updates AS (
    SELECT h.scd_id, s.*
    FROM open_rows h JOIN accepted_listing_source s ON s.list_id = h.list_id
    WHERE [s.seller_id, s.event_id] IS DISTINCT FROM [h.seller_id, h.event_id]
), changes AS (
    SELECT 'update' AS change_type, * FROM updates
    UNION ALL
    SELECT 'insert', md5(list_id || '|2023-03-01 12:00:00'), * FROM accepted_listing_source s
    WHERE NOT EXISTS (FROM open_rows h WHERE h.list_id = s.list_id) OR list_id IN (SELECT list_id FROM updates)
    UNION ALL
    SELECT 'delete', scd_id, list_id, NULL, NULL, NULL FROM open_rows ANTI JOIN listing_source USING (list_id)
)
SELECT *, TIMESTAMP '2023-03-01 12:00:00' AS row_updated_at, TIMESTAMP '2023-03-01 12:00:00' AS valid_from,
    if(change_type = 'insert', NULL, TIMESTAMP '2023-03-01 12:00:00') AS valid_to
FROM changes
