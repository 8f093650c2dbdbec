SELECT list_id, extracted_at,
    md5(
        coalesce(delivery, '_null_') || '-' || coalesce(num_tickets::VARCHAR, '_null_') || '-'
        || coalesce(unit_price::VARCHAR, '_null_') || '-' || coalesce(notes, '_null_')
    ) AS fingerprint
FROM listing_details
