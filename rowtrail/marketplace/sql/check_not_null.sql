SELECT *, concat_ws(
    ',', if(id IS NULL, 'id', NULL), if(status IS NULL, 'status', NULL), if(updated_at IS NULL, 'updated_at', NULL)
) AS null_columns
FROM status_extracts
WHERE null_columns <> ''
