WITH changes AS (
    SELECT *, if(op = 'delete', NULL, [status]) AS state FROM status_feed WHERE id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY change_id DESC) = 1
), turns AS (
    FROM changes QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY updated_at)
)
SELECT id, status, updated_at AS valid_from,
    lead(updated_at, 1, TIMESTAMP '9999-12-31 23:59:59.999') OVER (PARTITION BY id ORDER BY updated_at)::VARCHAR AS valid_to
FROM turns
QUALIFY state IS NOT NULL
