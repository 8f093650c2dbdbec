WITH sightings AS (
    SELECT *, [seller_id, event_id] IS DISTINCT FROM lag([seller_id, event_id]) OVER runs AS opens,
        total_price IS DISTINCT FROM lag(total_price) OVER runs AS repriced
    FROM accepted_listing_extracts
    WINDOW runs AS (PARTITION BY list_id ORDER BY extracted_at)
), listings AS (
    SELECT list_id, last(s ORDER BY extracted_at) AS latest, count(*) FILTER (opens) AS versions,
        max(extracted_at) FILTER (opens) AS opened, max(extracted_at) FILTER (opens OR repriced) AS stamped
    FROM sightings s GROUP BY list_id
)
SELECT list_id || '-' || strftime(timezone('America/Montreal', timezone('UTC', opened)), '%Y%m%d%H%M%S') AS listing_key,
    list_id, latest.seller_id, latest.event_id, latest.total_price,
    timezone('America/Montreal', timezone('UTC', stamped)) AS row_updated_at,
    timezone('America/Montreal', timezone('UTC', opened)) AS valid_from,
    versions
FROM listings
