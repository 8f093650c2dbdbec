WITH absences AS (
    SELECT id, extracted_at FROM (SELECT DISTINCT id FROM status_extracts), (SELECT DISTINCT extracted_at FROM status_extracts)
    EXCEPT
    SELECT id, extracted_at FROM status_extracts
), turns AS (
    SELECT * FROM (SELECT *, [status] AS tracked FROM accepted_status_extracts UNION ALL BY NAME FROM absences)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY extracted_at)
)
SELECT id, status, updated_at, extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) AS valid_to
FROM turns
QUALIFY tracked IS NOT NULL
