WITH RECURSIVE sightings AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at) AS n
    FROM accepted_status_extracts WHERE updated_at IS NOT NULL
), open_after AS (
    SELECT id, n, {status: status, since: updated_at} AS held FROM sightings WHERE n = 1
    UNION ALL
    SELECT s.id, s.n,
        if(s.status IS DISTINCT FROM held.status AND s.updated_at > held.since, {status: s.status, since: s.updated_at}, held)
    FROM open_after o JOIN sightings s ON s.id = o.id AND s.n = o.n + 1
)
SELECT md5(id || '|' || since) AS scd_id, id, status, since AS valid_from,
    lead(since) OVER (PARTITION BY id ORDER BY since) AS valid_to
FROM (SELECT DISTINCT id, held.status, held.since FROM open_after)
