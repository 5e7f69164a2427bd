-- uses: described_results, described_records
WITH facets AS (
    SELECT prb_id, old, unnest(['origin', 'target']) AS facet, unnest([origin, target]) AS facet_value
    FROM (
        SELECT prb_id, origin, target, true AS old FROM described_results
        UNION ALL
        SELECT prb_id, origin, target, false FROM described_records
    )
)
SELECT prb_id, facet, facet_value, count(*) FILTER (old) AS saved, count(*) FILTER (NOT old) AS added, count(*) AS total
FROM facets
WHERE facet_value IS NOT NULL
GROUP BY ALL
