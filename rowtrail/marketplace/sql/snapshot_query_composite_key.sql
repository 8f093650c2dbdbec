WITH offers AS (
    SELECT extracted_at, seller_id, event_id, count(*) AS listings, min(total_price) AS lowest_price
    FROM accepted_listing_extracts WHERE seller_id IS NOT NULL AND event_id IS NOT NULL GROUP BY ALL
), every_run AS (
    FROM (SELECT DISTINCT seller_id, event_id FROM offers), (SELECT DISTINCT extracted_at FROM listing_extracts)
), turns AS (
    SELECT * FROM every_run LEFT JOIN offers USING (seller_id, event_id, extracted_at)
    QUALIFY [listings, lowest_price]
        IS DISTINCT FROM lag([listings, lowest_price]) OVER (PARTITION BY seller_id, event_id ORDER BY extracted_at)
)
SELECT seller_id, event_id, listings, lowest_price, extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY seller_id, event_id ORDER BY extracted_at) AS valid_to
FROM turns
QUALIFY listings IS NOT NULL
