WITH turns AS (
    SELECT *
    FROM (SELECT *, [seller_id, event_id] AS tracked FROM accepted_listing_extracts UNION ALL BY NAME FROM listing_absences)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY list_id ORDER BY extracted_at)
)
SELECT list_id, seller_id, event_id, total_price, extracted_at AS valid_from, lead(extracted_at) OVER runs AS valid_to,
    lead(if(tracked IS NULL, 'delete', 'update')) OVER runs AS closed_by
FROM turns
WINDOW runs AS (PARTITION BY list_id ORDER BY extracted_at)
QUALIFY tracked IS NOT NULL
