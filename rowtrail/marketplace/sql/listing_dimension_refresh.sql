WITH versions AS (
    FROM listing_history WHERE listing_key IS NOT NULL QUALIFY count(*) OVER (PARTITION BY listing_key) = 1
), compared AS (
    SELECT h.*, s.total_price AS live_price, d.total_price AS published_price, d.row_updated_at AS published_stamp,
        d.listing_key IS NOT NULL AS published, d.valid_to IS NULL AS published_open,
        published AND s.list_id IS NOT NULL AND s.total_price IS DISTINCT FROM d.total_price AS moved
    FROM versions h
    LEFT JOIN accepted_listing_source s ON s.list_id = h.list_id
    LEFT JOIN listing_dim d ON d.listing_key = h.listing_key
)
SELECT listing_key, list_id, seller_id, event_id,
    if(published, if(moved AND published_open, live_price, published_price), total_price) AS total_price,
    if(
        published,
        if(moved AND valid_to IS NULL, TIMESTAMP '2023-03-01 07:00:00', published_stamp),
        timezone('America/Montreal', timezone('UTC', row_updated_at))
    ) AS row_updated_at,
    timezone('America/Montreal', timezone('UTC', valid_from)) AS valid_from,
    timezone('America/Montreal', timezone('UTC', valid_to)) AS valid_to
FROM compared
UNION ALL BY NAME
FROM listing_dim ANTI JOIN versions USING (listing_key)
