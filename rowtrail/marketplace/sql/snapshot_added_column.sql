WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM status_source WHERE id IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY id) = 1
)
SELECT scd_id, id, status, updated_at, NULL::VARCHAR AS carrier, valid_from,
    CASE
        WHEN valid_to = TIMESTAMP '9999-12-31 23:59:59.999' AND id IN (SELECT id FROM accepted) THEN '2023-03-01 12:00:00'
        ELSE valid_to::VARCHAR
    END AS valid_to
FROM status_history
UNION ALL
SELECT md5(id || '|2023-03-01 12:00:00') AS new_id, *, TIMESTAMP '2023-03-01 12:00:00', '9999-12-31 23:59:59.999'
FROM accepted
WHERE new_id NOT IN (SELECT scd_id FROM status_history)
