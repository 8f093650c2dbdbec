SELECT event_id, timezone('America/Montreal', timezone('UTC', purchased_at))::DATE AS local_date, count(*) AS purchases,
    coalesce(sum(quantity), 0)::BIGINT AS tickets, coalesce(sum(price_paid), 0)::DECIMAL(22, 2) AS revenue
FROM versioned_purchases
WHERE purchased_at IS NOT NULL
GROUP BY event_id, local_date
