WITH sightings AS (
    SELECT * FROM (
        SELECT DISTINCT 'seller' AS side, extracted_at, list_id, seller_id FROM listing_extracts
        UNION ALL BY NAME
        SELECT DISTINCT 'delivery' AS side, extracted_at, list_id, delivery FROM listing_details
    )
    QUALIFY count(*) OVER (PARTITION BY side, extracted_at, list_id) = 1
), starts AS (
    FROM sightings
    QUALIFY (seller_id, delivery)
        IS DISTINCT FROM lag((seller_id, delivery)) OVER (PARTITION BY side, list_id ORDER BY extracted_at)
), versions AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY side, list_id ORDER BY extracted_at) AS closed FROM starts
)
SELECT list_id, s.seller_id, d.delivery, greatest(s.extracted_at, d.extracted_at) AS valid_from,
    least(s.closed, d.closed) AS valid_to
FROM versions s JOIN versions d USING (list_id)
WHERE s.side = 'seller' AND d.side = 'delivery' AND valid_from < coalesce(valid_to, 'infinity')
