WITH sightings AS (
    SELECT *, [seller_id, event_id, total_price] AS tracked,
        row_number() OVER (PARTITION BY list_id ORDER BY extracted_at)
            - row_number() OVER (PARTITION BY list_id, tracked ORDER BY extracted_at) AS stretch
    FROM accepted_listing_extracts
), versions AS (
    SELECT list_id, seller_id, event_id, total_price, stretch,
        min(extracted_at) AS valid_from, max(extracted_at) AS last_seen_at, count(*) AS times_seen
    FROM sightings GROUP BY ALL
)
SELECT list_id, row_number() OVER in_time::INT AS version_no, seller_id, event_id, total_price, valid_from,
    lead(valid_from) OVER in_time AS valid_to, last_seen_at, times_seen
FROM versions
WINDOW in_time AS (PARTITION BY list_id ORDER BY valid_from)
