WITH moves AS (
    SELECT id, status AS from_status, lead(status) OVER in_time AS to_status,
        date_diff('microsecond', valid_from, lead(valid_from) OVER in_time) AS micros
    FROM status_history WHERE id IS NOT NULL
    WINDOW in_time AS (PARTITION BY id ORDER BY valid_from, scd_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS distinct_ids,
    sum(micros) / 1e6 / count(*) AS mean_seconds, max(micros) / 1e6 AS max_seconds
FROM moves
WHERE micros IS NOT NULL
GROUP BY from_status, to_status
