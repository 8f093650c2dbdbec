WITH RECURSIVE sightings AS (
    SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY extracted_at) AS n FROM accepted_listing_extracts
), open_after AS (
    SELECT list_id, n, {opened: n, price: total_price::HUGEINT} AS held FROM sightings WHERE n = 1
    UNION ALL
    SELECT s.list_id, s.n,
        CASE
            WHEN (s.total_price IS NULL) <> (held.price IS NULL) OR 10 * abs(s.total_price - held.price) > abs(held.price)
            THEN {opened: s.n, price: s.total_price::HUGEINT}
            ELSE held
        END
    FROM open_after o JOIN sightings s ON s.list_id = o.list_id AND s.n = o.n + 1
)
SELECT list_id, seller_id, event_id, total_price, extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY list_id ORDER BY extracted_at) AS valid_to
FROM sightings JOIN open_after USING (list_id, n)
WHERE held.opened = n
