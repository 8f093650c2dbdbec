WITH days AS (
    SELECT unnest(generate_series(min(valid_from)::DATE, max(valid_from)::DATE, INTERVAL 1 DAY)) AS midnight
    FROM status_history
), held AS (
    SELECT midnight::DATE AS as_of_date, status
    FROM days JOIN status_history ON valid_from <= midnight AND midnight < coalesce(valid_to, 'infinity')
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY midnight, id ORDER BY valid_from DESC, scd_id DESC) = 1
)
SELECT as_of_date, status, count(*) AS n_ids FROM held GROUP BY ALL
