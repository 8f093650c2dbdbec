WITH sightings AS (
    SELECT *, [seller_id, event_id] IS DISTINCT FROM lag([seller_id, event_id]) OVER runs AS opens,
        total_price IS DISTINCT FROM lag(total_price) OVER runs AS repriced
    FROM accepted_listing_extracts
    WINDOW runs AS (PARTITION BY list_id ORDER BY extracted_at)
), versions AS (
    SELECT list_id, seller_id, event_id, extracted_at AS opened,
        lead(extracted_at) OVER (PARTITION BY list_id ORDER BY extracted_at) AS closed
    FROM sightings WHERE opens
), overwritten AS (
    SELECT v.*, last(s.total_price ORDER BY s.extracted_at) AS total_price,
        max(s.extracted_at) FILTER (s.extracted_at = opened OR (s.repriced AND NOT s.opens)) AS stamped
    FROM versions v
    JOIN sightings s ON s.list_id = v.list_id AND s.extracted_at BETWEEN opened AND coalesce(closed, 'infinity')
    GROUP BY ALL
)
SELECT list_id || '-' || strftime(timezone('America/Montreal', timezone('UTC', opened)), '%Y%m%d%H%M%S') AS listing_key,
    list_id, seller_id, event_id, total_price,
    timezone('America/Montreal', timezone('UTC', stamped)) AS row_updated_at,
    timezone('America/Montreal', timezone('UTC', opened)) AS valid_from,
    timezone('America/Montreal', timezone('UTC', closed)) AS valid_to
FROM overwritten
