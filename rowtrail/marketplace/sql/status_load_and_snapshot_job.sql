WITH runs AS (
    SELECT DISTINCT date_trunc('week', received_at)::TIMESTAMP + INTERVAL 7 DAY AS run_at FROM status_feed
), last_changes AS (
    SELECT * FROM runs JOIN status_feed ON received_at < run_at WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_at, id ORDER BY change_id DESC) = 1
), starts AS (
    SELECT * FROM last_changes WHERE op <> 'delete'
    QUALIFY [status] IS DISTINCT FROM lag([status]) OVER (PARTITION BY id ORDER BY run_at)
)
SELECT id, status, updated_at, run_at AS valid_from,
    lead(run_at, 1, TIMESTAMP '9999-12-31 23:59:59.999') OVER (PARTITION BY id ORDER BY run_at)::VARCHAR AS valid_to
FROM starts
