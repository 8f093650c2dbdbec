WITH versions AS (
    SELECT *, count(*) OVER (PARTITION BY listing_key) AS n FROM listing_history WHERE listing_key IS NOT NULL
)
SELECT DISTINCT listing_key,
    CASE
        WHEN n > 1 THEN 'ambiguous'
        WHEN d.listing_key IS NULL THEN 'unpublished'
        WHEN n IS NULL THEN 'orphan'
        WHEN [h.list_id, h.seller_id, h.event_id] IS DISTINCT FROM [d.list_id, d.seller_id, d.event_id] THEN 'values_differ'
        WHEN timezone('America/Montreal', timezone('UTC', h.valid_from)) IS DISTINCT FROM d.valid_from
            OR timezone('America/Montreal', timezone('UTC', h.valid_to)) IS DISTINCT FROM d.valid_to THEN 'interval_differs'
    END AS finding,
    coalesce(n, 0) AS history_rows
FROM versions h FULL JOIN listing_dim d USING (listing_key)
WHERE finding IS NOT NULL
