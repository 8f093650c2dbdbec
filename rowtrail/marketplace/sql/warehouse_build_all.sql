WITH statuses AS (
    SELECT extracted_at, lag(id) OVER runs IS NOT NULL AS known, status IS DISTINCT FROM lag(status) OVER runs AS changed
    FROM accepted_status_extracts
    WINDOW runs AS (PARTITION BY id ORDER BY extracted_at)
    UNION ALL BY NAME SELECT DISTINCT extracted_at FROM status_extracts
), listings AS (
    SELECT extracted_at, lag(list_id) OVER runs IS NOT NULL AS known,
        [seller_id, event_id] IS DISTINCT FROM lag([seller_id, event_id]) OVER runs AS changed,
        total_price IS DISTINCT FROM lag(total_price) OVER runs AS repriced
    FROM accepted_listing_extracts
    WINDOW runs AS (PARTITION BY list_id ORDER BY extracted_at)
    UNION ALL BY NAME SELECT DISTINCT extracted_at FROM listing_extracts
), sightings AS (
    SELECT 'status_snapshot' AS target_name, * FROM statuses
    UNION ALL BY NAME SELECT 'listing_snapshot' AS target_name, * EXCLUDE (repriced) FROM listings
    UNION ALL BY NAME SELECT 'listing_dimension' AS target_name, * FROM listings
), runs AS (
    SELECT target_name, extracted_at AS run_at, count(*) FILTER (changed OR NOT known) AS inserted,
        count(*) FILTER (known AND changed) AS closed, count(*) FILTER (known AND repriced) AS overwritten
    FROM sightings GROUP BY ALL
)
SELECT *, sum(inserted) OVER (PARTITION BY target_name ORDER BY run_at)::BIGINT AS total_rows FROM runs
