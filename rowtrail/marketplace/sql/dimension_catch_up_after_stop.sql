WITH starts AS (
    SELECT * FROM accepted_listing_extracts
    QUALIFY [seller_id, event_id] IS DISTINCT FROM lag([seller_id, event_id]) OVER (PARTITION BY list_id ORDER BY extracted_at)
), versions AS (
    SELECT v.*, s.total_price AS last_price, s.extracted_at AS last_run,
        lead(v.extracted_at) OVER (PARTITION BY v.list_id ORDER BY v.extracted_at) AS closed,
        v.extracted_at = (SELECT min(extracted_at) FROM listing_extracts)
            AND s.list_id IS NOT NULL AND s.total_price IS DISTINCT FROM v.total_price AS overwritten
    FROM starts v
    LEFT JOIN (FROM accepted_listing_extracts WHERE extracted_at = (SELECT max(extracted_at) FROM listing_extracts)) s
        ON s.list_id = v.list_id
)
SELECT list_id || '-' || strftime(timezone('America/Montreal', timezone('UTC', extracted_at)), '%Y%m%d%H%M%S') AS listing_key,
    list_id, seller_id, event_id, if(overwritten, last_price, total_price) AS total_price,
    timezone('America/Montreal', timezone('UTC', if(overwritten AND closed IS NULL, last_run, extracted_at))) AS row_updated_at,
    timezone('America/Montreal', timezone('UTC', extracted_at)) AS valid_from,
    timezone('America/Montreal', timezone('UTC', closed)) AS valid_to
FROM versions
