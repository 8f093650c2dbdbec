WITH versions AS (
    FROM listing_history WHERE listing_key IS NOT NULL QUALIFY count(*) OVER (PARTITION BY listing_key) = 1
)
SELECT listing_key, h.list_id, d.total_price AS published_price,
    if(h.valid_to IS NULL AND s.list_id IS NOT NULL, s.total_price, h.total_price) AS rebuilt_price,
    h.valid_to IS NULL AS is_open
FROM versions h JOIN listing_dim d USING (listing_key) LEFT JOIN accepted_listing_source s ON s.list_id = h.list_id
WHERE published_price IS DISTINCT FROM rebuilt_price
