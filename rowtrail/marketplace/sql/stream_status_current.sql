SELECT id, status, updated_at, change_id
FROM status_feed
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1 AND op <> 'delete'
