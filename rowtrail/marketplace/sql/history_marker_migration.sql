SELECT * REPLACE (coalesce(valid_to::VARCHAR, '9999-12-31 23:59:59.999') AS valid_to) FROM listing_history
