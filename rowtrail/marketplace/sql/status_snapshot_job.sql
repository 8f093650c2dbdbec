WITH starts AS (
    SELECT * FROM accepted_status_extracts
    QUALIFY [status] IS DISTINCT FROM lag([status]) OVER (PARTITION BY id ORDER BY extracted_at)
)
SELECT md5(id || '|' || extracted_at) AS scd_id, id, status, updated_at,
    extracted_at AS row_updated_at, extracted_at AS valid_from,
    lead(extracted_at, 1, TIMESTAMP '9999-12-31 23:59:59.999') OVER (PARTITION BY id ORDER BY extracted_at)::VARCHAR AS valid_to
FROM starts
