WITH versions AS (
    SELECT h.*, s.total_price AS live_price,
        h.valid_to IS NULL AND s.list_id IS NOT NULL AND s.total_price IS DISTINCT FROM h.total_price AS overwritten
    FROM listing_history h LEFT JOIN accepted_listing_source s ON s.list_id = h.list_id
    WHERE listing_key IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY listing_key) = 1
)
SELECT listing_key, list_id, seller_id, event_id, if(overwritten, live_price, total_price) AS total_price,
    timezone('America/Montreal', timezone('UTC', if(overwritten, TIMESTAMP '2023-03-01 12:00:00', row_updated_at)))
        AS row_updated_at,
    timezone('America/Montreal', timezone('UTC', valid_from)) AS valid_from,
    timezone('America/Montreal', timezone('UTC', valid_to)) AS valid_to
FROM versions
