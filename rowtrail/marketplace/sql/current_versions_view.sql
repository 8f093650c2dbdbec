SELECT scd_id, id, status, updated_at, valid_from FROM status_history WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59.999'
