SELECT * REPLACE (valid_to::VARCHAR AS valid_to),
    if(h.valid_to < '2023-01-01', 'archive', 'active') AS stored_in,
    if(h.valid_to < '2023-01-01', strftime(h.valid_to, '%Y-%m'), NULL) AS closed_month
FROM status_history h
