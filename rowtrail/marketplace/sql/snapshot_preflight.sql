WITH open_rows AS (
    FROM status_history WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59.999'
), findings AS (
    SELECT 'null_key' AS problem, id FROM status_source WHERE id IS NULL
    UNION ALL
    SELECT 'repeated_key', id FROM status_source WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) > 1
    UNION ALL
    SELECT 'null_time', id FROM status_source WHERE id IS NOT NULL AND updated_at IS NULL
    UNION ALL
    SELECT 'same_time', id FROM status_source s
    WHERE EXISTS (FROM open_rows h WHERE h.id = s.id AND h.status IS DISTINCT FROM s.status AND h.valid_from = s.updated_at)
    UNION ALL
    SELECT 'earlier_time', id FROM status_source s
    WHERE EXISTS (FROM open_rows h WHERE h.id = s.id AND h.status IS DISTINCT FROM s.status AND h.valid_from > s.updated_at)
    UNION ALL
    SELECT 'wrong_marker', id FROM status_history WHERE id IS NOT NULL AND valid_to IS NULL
)
SELECT problem, id, count(*) AS n_rows FROM findings GROUP BY ALL
