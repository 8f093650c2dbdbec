SELECT id,
    min(valid_from) FILTER (meaning = 'placed') AS placed_at,
    min(valid_from) FILTER (meaning = 'paid') AS paid_at,
    min(valid_from) FILTER (meaning = 'in_transit') AS in_transit_at,
    min(valid_from) FILTER (meaning = 'delivered') AS delivered_at,
    last(status ORDER BY valid_from, scd_id) AS latest_status,
    date_diff('microsecond', placed_at, delivered_at) / 1e6 AS seconds_to_deliver
FROM (
    SELECT *, translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS meaning
    FROM status_history WHERE id IS NOT NULL
)
GROUP BY id
