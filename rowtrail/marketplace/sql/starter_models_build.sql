WITH first_model AS (
    SELECT id FROM status_source UNION ALL VALUES (1), (NULL)
), ids AS (
    SELECT 'first' AS model, id, count(*) AS n FROM first_model GROUP BY id
    UNION ALL
    SELECT 'second', id, count(*) FROM first_model WHERE id = 1 GROUP BY id
)
SELECT model, check_name, sum(n)::BIGINT AS model_rows,
    sum(if(check_name = 'unique', (id IS NOT NULL AND n > 1)::INT, if(id IS NULL, n, 0)))::BIGINT AS failures,
    failures = 0 AS passed
FROM ids, unnest(['unique', 'not_null']) checks(check_name)
GROUP BY model, check_name
