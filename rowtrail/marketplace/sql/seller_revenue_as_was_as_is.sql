WITH holders AS (
    SELECT list_id, seller_id FROM listing_history WHERE valid_to IS NULL
    QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY valid_from DESC, scd_id DESC) = 1
), credits AS (
    SELECT true AS was, seller_id, price_paid FROM versioned_purchases
    UNION ALL
    SELECT false, holders.seller_id, price_paid FROM versioned_purchases LEFT JOIN holders USING (list_id)
)
SELECT seller_id,
    count(*) FILTER (was) AS purchases_as_was,
    coalesce(sum(price_paid) FILTER (was), 0)::DECIMAL(22, 2) AS revenue_as_was,
    count(*) FILTER (NOT was) AS purchases_as_is,
    coalesce(sum(price_paid) FILTER (NOT was), 0)::DECIMAL(22, 2) AS revenue_as_is
FROM credits
GROUP BY seller_id
