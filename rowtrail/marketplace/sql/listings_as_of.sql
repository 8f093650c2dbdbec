SELECT list_id, scd_id, seller_id, event_id, total_price, valid_from
FROM listing_history
WHERE list_id IS NOT NULL AND valid_from <= '2022-11-06 06:30:00' AND coalesce(valid_to > '2022-11-06 06:30:00', true)
QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY valid_from DESC, scd_id DESC) = 1
