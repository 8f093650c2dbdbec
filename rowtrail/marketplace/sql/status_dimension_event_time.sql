WITH RECURSIVE sightings AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at) AS n,
        translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS meaning
    FROM accepted_status_extracts
), open_after AS (
    -- For each sighting from the first with a time on, the number of the one that opened the version then open.
    SELECT id, min(n) AS n, min(n) AS opener FROM sightings WHERE updated_at IS NOT NULL GROUP BY id
    UNION ALL
    SELECT s.id, s.n, if(s.meaning IS DISTINCT FROM v.meaning AND s.updated_at > v.updated_at, s.n, o.opener)
    FROM open_after o
    JOIN sightings s ON s.id = o.id AND s.n = o.n + 1
    JOIN sightings v ON v.id = o.id AND v.n = o.opener
), admitted AS (
    SELECT s.*, opener, s.updated_at IS DISTINCT FROM lag(s.updated_at) OVER (PARTITION BY s.id ORDER BY s.n) AS moved
    FROM open_after o
    JOIN sightings s ON s.id = o.id AND s.n = o.n
    JOIN sightings v ON v.id = o.id AND v.n = o.opener AND v.meaning IS NOT DISTINCT FROM s.meaning
), versions AS (
    SELECT id, first(status ORDER BY n) AS status, first(updated_at ORDER BY n) AS since, min(extracted_at) AS opened,
        last(updated_at ORDER BY n) AS last_update, max(extracted_at) FILTER (moved AND n > opener) AS stamped
    FROM admitted
    GROUP BY id, opener
)
SELECT id || '-' || strftime(timezone('America/Montreal', timezone('UTC', opened)), '%Y%m%d%H%M%S') AS status_key,
    id, status, coalesce(lead(since) OVER later, last_update) AS updated_at,
    timezone('America/Montreal', timezone('UTC', coalesce(stamped, since))) AS row_updated_at,
    timezone('America/Montreal', timezone('UTC', since)) AS valid_from,
    timezone('America/Montreal', timezone('UTC', lead(since) OVER later)) AS valid_to
FROM versions
WINDOW later AS (PARTITION BY id ORDER BY opened)
