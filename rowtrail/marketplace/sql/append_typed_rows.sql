WITH parsed AS (
    SELECT *,
        if(regexp_full_match(id_text, ' *[+-]?[0-9]+ *'), try_cast(trim(id_text, ' ') AS BIGINT), NULL) AS id,
        CASE
            WHEN regexp_full_match(updated_text, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
                AND trim(updated_text, ' ') >= '0001'
            THEN try_cast(trim(updated_text, ' ') AS TIMESTAMP)
        END AS updated_at
    FROM status_inserts
)
SELECT id, status, updated_at::VARCHAR AS updated_at FROM status_source
UNION ALL
SELECT id, status_text, updated_at::VARCHAR FROM parsed
WHERE (id IS NULL) = (id_text IS NULL) AND (updated_at IS NULL) = (updated_text IS NULL)
