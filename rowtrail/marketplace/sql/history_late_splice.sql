WITH corrections AS (
    FROM status_feed WHERE op <> 'delete' AND updated_at <= (SELECT max(valid_from) FROM status_history)
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY change_id DESC) = 1
), starts AS (
    SELECT * FROM (
        SELECT scd_id, id, status, valid_from, valid_to, false AS corrected FROM status_history
        UNION ALL
        SELECT h.scd_id, h.id, c.status, c.updated_at, h.valid_to, true
        FROM status_history h
        JOIN corrections c ON c.id = h.id AND h.valid_from <= c.updated_at AND c.updated_at < coalesce(h.valid_to, 'infinity')
    )
    QUALIFY row_number() OVER (PARTITION BY scd_id, valid_from ORDER BY corrected DESC) = 1
), pieces AS (
    FROM starts QUALIFY [status] IS DISTINCT FROM lag([status]) OVER (PARTITION BY scd_id ORDER BY valid_from)
)
SELECT scd_id AS parent_scd_id, id, status, valid_from,
    coalesce(lead(valid_from) OVER (PARTITION BY scd_id ORDER BY valid_from), valid_to)::VARCHAR AS valid_to
FROM pieces
