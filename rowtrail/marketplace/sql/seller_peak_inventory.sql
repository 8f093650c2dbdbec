WITH versions AS (
    FROM listing_history WHERE list_id IS NOT NULL AND seller_id IS NOT NULL AND valid_from < coalesce(valid_to, 'infinity')
), levels AS (
    SELECT v.seller_id, moment, count(DISTINCT list_id) AS held,
        count(DISTINCT list_id) FILTER (valid_to IS NULL) AS held_open
    FROM (SELECT DISTINCT seller_id, valid_from AS moment FROM versions) m
    JOIN versions v ON v.seller_id = m.seller_id AND valid_from <= moment AND moment < coalesce(valid_to, 'infinity')
    GROUP BY ALL
)
SELECT seller_id, max(held) AS peak_listings, first(moment ORDER BY held DESC, moment) AS peak_at,
    max(held_open) AS open_listings
FROM levels
GROUP BY seller_id
