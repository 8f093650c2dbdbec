WITH batch AS (
    SELECT * EXCLUDE (extracted_at) FROM accepted_listing_extracts
    WHERE extracted_at = (SELECT max(extracted_at) FROM listing_extracts)
)
FROM listing_source ANTI JOIN batch USING (list_id)
UNION ALL
FROM batch
