SELECT listing_key, list_id, row_number() OVER rows_of::INT AS version_no, seller_id, total_price,
    lag(seller_id) OVER rows_of AS previous_seller_id,
    last_value(seller_id) OVER rows_of AS latest_seller_id,
    last_value(total_price) OVER rows_of AS latest_price,
    valid_to IS NULL AND lead(listing_key) OVER rows_of IS NULL AS is_current
FROM listing_dim
WINDOW rows_of AS (
    PARTITION BY list_id ORDER BY valid_from, listing_key ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
