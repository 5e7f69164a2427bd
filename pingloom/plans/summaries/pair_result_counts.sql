-- The number of results of each type per probe and target that used one origin or two.
-- uses: described_results
SELECT n_origins, unnest(['ping', 'dns', 'traceroute']) AS msm_type, unnest(per_type) AS result_count
FROM (
    SELECT count(DISTINCT origin)::INT AS n_origins,
        [count(*) FILTER (msm_type = 'ping'), count(*) FILTER (msm_type = 'dns'),
            count(*) FILTER (msm_type = 'traceroute')] AS per_type
    FROM described_results
    GROUP BY prb_id, target
)
WHERE n_origins IN (1, 2)
