WITH sightings AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER runs AS turns,
        total_price IS DISTINCT FROM lag(total_price) OVER runs AS repriced
    FROM (SELECT *, [seller_id, event_id] AS tracked FROM accepted_listing_extracts UNION ALL BY NAME FROM listing_absences)
    WINDOW runs AS (PARTITION BY list_id ORDER BY extracted_at)
), versions AS (
    SELECT list_id, seller_id, event_id, extracted_at AS opened,
        lead(extracted_at) OVER (PARTITION BY list_id ORDER BY extracted_at) AS closed
    FROM sightings WHERE turns
    QUALIFY tracked IS NOT NULL
), overwritten AS (
    SELECT v.*, last(s.total_price ORDER BY s.extracted_at) AS total_price,
        max(s.extracted_at) FILTER (s.extracted_at = opened OR (s.repriced AND NOT s.turns)) AS stamped
    FROM versions v
    JOIN sightings s ON s.list_id = v.list_id AND s.extracted_at BETWEEN opened AND coalesce(closed, 'infinity')
    WHERE s.tracked IS NOT NULL
    GROUP BY ALL
)
SELECT list_id, seller_id, event_id, total_price,
    timezone('America/Montreal', timezone('UTC', stamped)) AS row_updated_at,
    timezone('America/Montreal', timezone('UTC', opened)) AS valid_from,
    coalesce(timezone('America/Montreal', timezone('UTC', closed)), TIMESTAMP '9999-12-31 23:59:59.999')::VARCHAR AS valid_to
FROM overwritten
