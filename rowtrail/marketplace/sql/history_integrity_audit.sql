WITH versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY list_id ORDER BY valid_from, scd_id) AS next_from FROM listing_history
)
SELECT scd_id, problem, list_id, valid_from, valid_to
FROM versions, unnest(['null_key', 'inverted', 'empty', 'extra_open', 'overlap', 'gap']) problems(problem)
WHERE CASE
    WHEN list_id IS NULL THEN problem = 'null_key'
    WHEN problem = 'inverted' THEN valid_to < valid_from
    WHEN problem = 'empty' THEN valid_to = valid_from
    WHEN problem = 'extra_open' THEN valid_to IS NULL AND next_from IS NOT NULL
    WHEN problem = 'overlap' THEN valid_to > next_from
    WHEN problem = 'gap' THEN valid_to < next_from
END
