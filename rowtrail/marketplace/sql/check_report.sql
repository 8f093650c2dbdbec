WITH checked(table_name, column_name, contents) AS (
    SELECT 'listing_source', 'list_id', list(list_id::VARCHAR) FROM listing_source
    UNION ALL SELECT 'status_source', 'id', list(id::VARCHAR) FROM status_source
    UNION ALL SELECT 'listing_history', 'scd_id', list(scd_id) FROM listing_history
    UNION ALL SELECT 'listing_history', 'listing_key', list(listing_key) FROM listing_history
    UNION ALL SELECT 'status_history', 'scd_id', list(scd_id) FROM status_history
    UNION ALL SELECT 'listing_dim', 'listing_key', list(listing_key) FROM listing_dim
), counted AS (
    SELECT *, count(*) AS n FROM (SELECT table_name, column_name, unnest(contents) AS entry FROM checked) GROUP BY ALL
)
SELECT table_name, column_name, check_name, coalesce(sum(n), 0)::BIGINT AS table_rows,
    CASE check_name
        WHEN 'unique' THEN count(entry) FILTER (n > 1)
        ELSE coalesce(sum(n) FILTER (entry IS NULL), 0)
    END::BIGINT AS failures,
    failures = 0 AS passed
FROM checked LEFT JOIN counted USING (table_name, column_name), unnest(['unique', 'not_null']) checks(check_name)
GROUP BY table_name, column_name, check_name
