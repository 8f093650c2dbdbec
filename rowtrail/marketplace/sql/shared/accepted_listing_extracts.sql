SELECT * FROM (SELECT DISTINCT * FROM listing_extracts WHERE list_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY extracted_at, list_id) = 1
