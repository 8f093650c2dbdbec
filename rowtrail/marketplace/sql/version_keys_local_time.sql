WITH changes AS (
    SELECT DISTINCT change_id, id, timezone('America/Montreal', timezone('UTC', updated_at)) AS local_time,
        id || '-' || strftime(local_time, '%Y%m%d%H%M%S') AS version_key
    FROM status_feed
)
SELECT *, count(version_key) OVER (PARTITION BY version_key) > 1 AS collides FROM changes
