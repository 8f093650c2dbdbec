WITH live AS (
    SELECT *, count(*) OVER (PARTITION BY list_id) AS n FROM (SELECT DISTINCT * FROM listing_source)
    QUALIFY row_number() OVER (PARTITION BY list_id) = 1
), versions AS (
    SELECT h.seller_id,
        CASE
            WHEN n IS NULL THEN 'gone'
            WHEN n > 1 THEN 'conflicting'
            WHEN [s.seller_id, s.event_id] IS DISTINCT FROM [h.seller_id, h.event_id] THEN 'tracked_changed'
            WHEN s.total_price IS DISTINCT FROM h.total_price THEN 'price_stale'
            ELSE 'in_sync'
        END AS drift
    FROM listing_history h LEFT JOIN live s USING (list_id)
    WHERE h.valid_to IS NULL AND h.list_id IS NOT NULL
)
SELECT seller_id, count(*) AS open_versions,
    count(*) FILTER (drift = 'gone') AS gone,
    count(*) FILTER (drift = 'conflicting') AS conflicting,
    count(*) FILTER (drift = 'tracked_changed') AS tracked_changed,
    count(*) FILTER (drift = 'price_stale') AS price_stale,
    count(*) FILTER (drift = 'in_sync') AS in_sync
FROM versions
GROUP BY seller_id
