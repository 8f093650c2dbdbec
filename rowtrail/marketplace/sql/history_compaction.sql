WITH versions AS (
    SELECT *, list_id IS NOT NULL AND lag(valid_to) OVER in_time = valid_from
        AND lag(seller_id) OVER in_time IS NOT DISTINCT FROM seller_id AS continues
    FROM listing_history
    WINDOW in_time AS (PARTITION BY list_id ORDER BY valid_from, scd_id)
), members AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY list_id ORDER BY valid_from, scd_id) AS stretch FROM versions
)
SELECT scd_id, list_id, seller_id, event_id, total_price, valid_from, last_value(valid_to) OVER whole AS valid_to,
    count(*) OVER whole AS merged_versions
FROM members
WINDOW whole AS (
    PARTITION BY list_id, stretch ORDER BY valid_from, scd_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_number() OVER whole = 1
