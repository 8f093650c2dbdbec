SELECT list_id, row_number() OVER (ORDER BY count(*) DESC, list_id)::INT AS place, count(*) AS versions,
    count(DISTINCT seller_id) AS sellers, min(valid_from) AS first_from, max(valid_from) AS last_from
FROM listing_history
WHERE list_id IS NOT NULL
GROUP BY list_id
QUALIFY place <= 100
