WITH held AS (
    SELECT side, id, status
    FROM status_history, (VALUES ('old', TIMESTAMP '2023-02-01'), ('new', TIMESTAMP '2023-02-20')) instants(side, moment)
    WHERE id IS NOT NULL AND valid_from <= moment AND moment < coalesce(valid_to, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY side, id ORDER BY valid_from DESC, scd_id DESC) = 1
)
SELECT id, CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    a.status AS old_status, b.status AS new_status
FROM (FROM held WHERE side = 'old') a FULL JOIN (FROM held WHERE side = 'new') b USING (id)
WHERE change_type <> 'changed' OR a.status IS DISTINCT FROM b.status
