-- uses: described_results
WITH counts AS (
    SELECT unnest(['ping', 'dns', 'traceroute']) AS kind, unnest(per_type) AS n
    FROM (
        SELECT [count(*) FILTER (msm_type = 'ping'), count(*) FILTER (msm_type = 'dns'),
            count(*) FILTER (msm_type = 'traceroute')] AS per_type
        FROM described_results
        GROUP BY prb_id
    )
)
SELECT kind AS msm_type, count(n) AS num_keys, coalesce(sum(n), 0)::BIGINT AS total, avg(n) AS avg_count,
    min(n) AS min_count, max(n) AS max_count
FROM (VALUES ('ping'), ('dns'), ('traceroute')) kinds(kind) LEFT JOIN counts USING (kind)
GROUP BY kind
