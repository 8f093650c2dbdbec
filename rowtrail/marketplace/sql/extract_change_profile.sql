WITH states AS (
    SELECT extracted_at, lead(extracted_at) OVER (ORDER BY extracted_at) AS next_at
    FROM (SELECT DISTINCT extracted_at FROM listing_extracts)
), earlier AS (
    SELECT * EXCLUDE (next_at) REPLACE (next_at AS extracted_at) FROM accepted_listing_extracts JOIN states USING (extracted_at)
), pairs AS (
    SELECT extracted_at, a.list_id IS NOT NULL AS was, b.list_id IS NOT NULL AS now,
        a.total_price IS DISTINCT FROM b.total_price AS type1,
        [a.seller_id, a.event_id] IS DISTINCT FROM [b.seller_id, b.event_id] AS type2
    FROM earlier a FULL JOIN accepted_listing_extracts b USING (extracted_at, list_id)
)
SELECT next_at AS extracted_at,
    count(*) FILTER (now AND NOT was) AS arrived,
    count(*) FILTER (was AND NOT now) AS gone,
    count(*) FILTER (was AND now AND type1 AND NOT type2) AS type1_only,
    count(*) FILTER (was AND now AND type2 AND NOT type1) AS type2_only,
    count(*) FILTER (was AND now AND type1 AND type2) AS both_types,
    count(*) FILTER (was AND now AND NOT type1 AND NOT type2) AS unchanged
FROM states LEFT JOIN pairs ON pairs.extracted_at = next_at
WHERE next_at IS NOT NULL
GROUP BY next_at
