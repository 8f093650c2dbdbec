SELECT * FROM (SELECT DISTINCT id, status, updated_at FROM status_source WHERE id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY id) = 1
