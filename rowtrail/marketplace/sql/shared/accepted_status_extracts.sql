SELECT * FROM (SELECT DISTINCT * FROM status_extracts WHERE id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY extracted_at, id) = 1
