WITH offers AS (
    SELECT DISTINCT list_id, delivery, num_tickets, unit_price, extracted_at,
        list_id || '/' || translate(trim(delivery, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS channel
    FROM listing_details
), accepted AS (
    SELECT *, {tickets: num_tickets, price: unit_price} AS tracked FROM offers WHERE channel IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY extracted_at, channel) = 1
), absences AS (
    SELECT channel, extracted_at FROM (SELECT DISTINCT channel FROM accepted), (SELECT DISTINCT extracted_at FROM offers)
    EXCEPT
    SELECT channel, extracted_at FROM offers
), turns AS (
    FROM (FROM accepted UNION ALL BY NAME FROM absences)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY channel ORDER BY extracted_at)
)
SELECT md5(channel || '|' || extracted_at) AS scd_id, list_id, delivery, num_tickets, unit_price,
    extracted_at AS valid_from, lead(extracted_at) OVER (PARTITION BY channel ORDER BY extracted_at) AS valid_to
FROM turns
QUALIFY tracked IS NOT NULL
