SELECT listing_key, count(*) AS n_versions, min(valid_from) AS first_from, max(valid_from) AS last_from,
    CASE
        WHEN date_trunc('second', first_from) = date_trunc('second', last_from) THEN 'same_second'
        WHEN timezone('America/Montreal', timezone('UTC', date_trunc('second', first_from)))
            = timezone('America/Montreal', timezone('UTC', date_trunc('second', last_from))) THEN 'repeated_hour'
        ELSE 'other'
    END AS cause
FROM listing_history
WHERE listing_key IS NOT NULL
GROUP BY listing_key
HAVING n_versions > 1
