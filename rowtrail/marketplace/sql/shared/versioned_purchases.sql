SELECT p.*, h.scd_id, h.listing_key, h.seller_id, h.event_id
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM ticket_purchases) p
LEFT JOIN listing_history h
    ON h.list_id = p.list_id AND h.valid_from <= p.purchased_at AND p.purchased_at < coalesce(h.valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY p.purchase_id ORDER BY h.valid_from DESC, h.scd_id DESC) = 1
