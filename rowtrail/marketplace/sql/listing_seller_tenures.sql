WITH versions AS (
    SELECT *, [seller_id] IS DISTINCT FROM lag([seller_id]) OVER in_time AS takes_over
    FROM listing_dim
    WINDOW in_time AS (PARTITION BY list_id ORDER BY valid_from, listing_key)
)
SELECT list_id, seller_id, count(*) AS versions, count(*) FILTER (takes_over) AS spells, min(valid_from) AS first_from,
    last(valid_to ORDER BY valid_from, listing_key) AS last_to,
    last(total_price ORDER BY valid_from, listing_key) AS last_price,
    min(total_price) AS lowest_price, max(total_price) AS highest_price
FROM versions
GROUP BY list_id, seller_id
