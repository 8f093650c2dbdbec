SELECT md5(concat(id, '|', updated_at)) AS scd_id, *, updated_at AS row_updated_at, updated_at AS valid_from,
    '9999-12-31 23:59:59.999' AS valid_to
FROM status_source
