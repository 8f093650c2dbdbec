WITH stages(stage, statuses) AS (
    VALUES ('fulfilled', ['delivered']), ('undone', ['cancelled', 'returned', 'refunded']),
        ('under_way', ['placed', 'paid', 'packed', 'in_transit', 'on_hold'])
), starts AS (
    SELECT 'order-' || id AS order_code, extracted_at, stage
    FROM (
        SELECT id, extracted_at, coalesce(stage, 'unknown') AS stage
        FROM accepted_status_extracts
        LEFT JOIN stages
            ON list_contains(statuses, translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
    )
    QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY id ORDER BY extracted_at)
)
SELECT md5(order_code || '|' || extracted_at) AS scd_id, order_code, stage, extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY order_code ORDER BY extracted_at) AS valid_to
FROM starts
