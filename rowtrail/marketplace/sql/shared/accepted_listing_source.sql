SELECT * FROM (SELECT DISTINCT * FROM listing_source WHERE list_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY list_id) = 1
