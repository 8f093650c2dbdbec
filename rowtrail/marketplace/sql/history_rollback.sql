SELECT * REPLACE (if(action = 'reopened', '9999-12-31 23:59:59.999', valid_to::VARCHAR) AS valid_to)
FROM (
    SELECT *, CASE
        WHEN valid_from > TIMESTAMP '2023-02-15' THEN 'withdrawn'
        WHEN valid_to > TIMESTAMP '2023-02-15' AND valid_to != TIMESTAMP '9999-12-31 23:59:59.999' THEN 'reopened'
        ELSE 'kept'
    END AS action
    FROM status_history
)
