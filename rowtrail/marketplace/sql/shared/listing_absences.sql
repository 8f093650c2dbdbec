-- The runs that hold no row at all for a listing.
SELECT list_id, extracted_at
FROM (SELECT DISTINCT list_id FROM listing_extracts), (SELECT DISTINCT extracted_at FROM listing_extracts)
EXCEPT
SELECT list_id, extracted_at FROM listing_extracts
