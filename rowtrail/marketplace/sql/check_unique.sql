SELECT extracted_at, list_id, count(*) AS n_rows, count(DISTINCT [seller_id, event_id, total_price]) AS n_variants
FROM listing_extracts
WHERE list_id IS NOT NULL
GROUP BY extracted_at, list_id
HAVING n_rows > 1
