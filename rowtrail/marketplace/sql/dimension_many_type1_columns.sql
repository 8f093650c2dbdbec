WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (seat, seat_numbers) FROM listing_details WHERE list_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY extracted_at, list_id) = 1
), sightings AS (
    SELECT *, [delivery] IS DISTINCT FROM lag([delivery]) OVER runs AS opens,
        (num_tickets, unit_price, notes) IS DISTINCT FROM lag((num_tickets, unit_price, notes)) OVER runs AS edited
    FROM accepted
    WINDOW runs AS (PARTITION BY list_id ORDER BY extracted_at)
), versions AS (
    SELECT list_id, delivery, extracted_at AS opened,
        lead(extracted_at) OVER (PARTITION BY list_id ORDER BY extracted_at) AS closed
    FROM sightings WHERE opens
), overwritten AS (
    SELECT v.*, last(s ORDER BY s.extracted_at) AS latest,
        max(s.extracted_at) FILTER (s.extracted_at = opened OR (s.edited AND NOT s.opens)) AS stamped
    FROM versions v
    JOIN sightings s ON s.list_id = v.list_id AND s.extracted_at BETWEEN opened AND coalesce(closed, 'infinity')
    GROUP BY ALL
)
SELECT list_id || '-' || strftime(timezone('America/Montreal', timezone('UTC', opened)), '%Y%m%d%H%M%S') AS details_key,
    list_id, delivery, latest.num_tickets, latest.unit_price, latest.notes,
    timezone('America/Montreal', timezone('UTC', stamped)) AS row_updated_at,
    timezone('America/Montreal', timezone('UTC', opened)) AS valid_from,
    timezone('America/Montreal', timezone('UTC', closed)) AS valid_to
FROM overwritten
