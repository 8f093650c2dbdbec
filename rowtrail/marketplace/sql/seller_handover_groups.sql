WITH RECURSIVE links AS (
    SELECT DISTINCT a.seller_id, b.seller_id AS other FROM listing_history a JOIN listing_history b USING (list_id)
    WHERE a.seller_id <> b.seller_id
), least_reached(seller_id, group_id) USING KEY (seller_id) AS (
    SELECT DISTINCT seller_id, seller_id FROM listing_history WHERE seller_id IS NOT NULL
    UNION ALL
    SELECT links.other, min(lowered.group_id)
    FROM least_reached lowered
    JOIN links ON links.seller_id = lowered.seller_id
    JOIN recurring.least_reached known ON known.seller_id = links.other AND known.group_id > lowered.group_id
    GROUP BY links.other
)
SELECT seller_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM least_reached
