WITH starts AS (
    SELECT *, [translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')] AS meaning
    FROM accepted_status_extracts
    QUALIFY meaning IS DISTINCT FROM lag(meaning) OVER (PARTITION BY id ORDER BY extracted_at)
)
SELECT sha256(id || '@' || strftime(extracted_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id, id, status,
    extracted_at AS valid_from, lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) AS valid_to
FROM starts
