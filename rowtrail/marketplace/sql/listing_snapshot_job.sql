WITH starts AS (
    SELECT * FROM accepted_listing_extracts
    QUALIFY [seller_id, event_id] IS DISTINCT FROM lag([seller_id, event_id]) OVER (PARTITION BY list_id ORDER BY extracted_at)
)
SELECT md5(list_id || '|' || extracted_at) AS scd_id,
    list_id || '-' || strftime(timezone('America/Montreal', timezone('UTC', extracted_at)), '%Y%m%d%H%M%S') AS listing_key,
    list_id, seller_id, event_id, total_price, md5(coalesce(total_price::VARCHAR, '_null_')) AS t1_key,
    extracted_at AS row_updated_at, extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY list_id ORDER BY extracted_at) AS valid_to
FROM starts
