WITH versions AS (
    FROM listing_history WHERE listing_key IS NOT NULL QUALIFY count(*) OVER (PARTITION BY listing_key) = 1
), compared AS (
    SELECT h.*, s.total_price AS live_price, d.total_price AS published_price, d.row_updated_at AS published_stamp,
        d.listing_key IS NULL AS inserted,
        NOT inserted AND d.valid_to IS NULL AND h.valid_to IS NOT NULL AS closed,
        NOT inserted AND d.valid_to IS NULL AND s.list_id IS NOT NULL AND s.total_price IS DISTINCT FROM d.total_price
            AS overwritten
    FROM versions h
    LEFT JOIN accepted_listing_source s ON s.list_id = h.list_id
    LEFT JOIN listing_dim d ON d.listing_key = h.listing_key
)
SELECT listing_key, list_id, seller_id, event_id,
    CASE WHEN inserted THEN total_price WHEN overwritten THEN live_price ELSE published_price END AS total_price,
    CASE
        WHEN inserted THEN timezone('America/Montreal', timezone('UTC', row_updated_at))
        WHEN closed THEN published_stamp
        ELSE TIMESTAMP '2023-03-01 07:00:00'
    END AS row_updated_at,
    timezone('America/Montreal', timezone('UTC', valid_from)) AS valid_from,
    timezone('America/Montreal', timezone('UTC', valid_to)) AS valid_to,
    inserted, closed, overwritten
FROM compared
WHERE inserted OR closed OR overwritten
