WITH ends AS (
    SELECT scd_id, min(valid_to) AS ends_at FROM status_staged WHERE change_type IN ('update', 'delete') GROUP BY scd_id
), inserts AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (change_type) FROM status_staged WHERE change_type = 'insert')
    QUALIFY count(*) OVER (PARTITION BY scd_id) = 1
)
SELECT h.* REPLACE (
    if(coalesce(valid_to = TIMESTAMP '9999-12-31 23:59:59.999', true), coalesce(ends_at, valid_to), valid_to)::VARCHAR AS valid_to
)
FROM status_history h LEFT JOIN ends USING (scd_id)
UNION ALL BY NAME
SELECT * REPLACE (valid_to::VARCHAR AS valid_to) FROM inserts WHERE scd_id NOT IN (SELECT scd_id FROM status_history)
