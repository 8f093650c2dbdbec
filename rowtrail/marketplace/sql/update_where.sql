SELECT id, if(idle, 'expired', status) AS status, if(idle, TIMESTAMP '2023-03-01', updated_at) AS updated_at, carrier
FROM (SELECT *, status IN ('placed', 'paid', 'on_hold') AND updated_at < '2023-02-24' AS idle FROM status_source)
