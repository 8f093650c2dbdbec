WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM listing_details WHERE list_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY extracted_at, list_id) = 1
), sightings AS (
    SELECT *, CASE WHEN row_number() OVER runs > 1 THEN concat_ws(
        ',',
        if(delivery IS DISTINCT FROM lag(delivery) OVER runs, 'delivery', NULL),
        if(seat IS DISTINCT FROM lag(seat) OVER runs, 'seat', NULL),
        if(seat_numbers IS DISTINCT FROM lag(seat_numbers) OVER runs, 'seat_numbers', NULL),
        if(num_tickets IS DISTINCT FROM lag(num_tickets) OVER runs, 'num_tickets', NULL),
        if(unit_price IS DISTINCT FROM lag(unit_price) OVER runs, 'unit_price', NULL),
        if(notes IS DISTINCT FROM lag(notes) OVER runs, 'notes', NULL)
    ) END AS changed_columns
    FROM accepted
    WINDOW runs AS (PARTITION BY list_id ORDER BY extracted_at)
)
SELECT list_id, delivery, seat.section AS seat_section, len(seat_numbers)::INT AS seat_count, num_tickets, unit_price,
    notes, changed_columns, extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY list_id ORDER BY extracted_at) AS valid_to
FROM sightings
WHERE changed_columns IS DISTINCT FROM ''
