WITH numbered AS (
    SELECT *, msm_id IS NULL OR prb_id IS NULL OR ts IS NULL AS keyless,
        row_number() OVER (PARTITION BY msm_id, prb_id, ts ORDER BY result_id) AS copy_no
    FROM probe_results
)
SELECT fw, count(*) AS results,
    count(*) FILTER (keyless) AS missing_keys,
    count(*) FILTER (coalesce(origin, '') = '') AS no_origin,
    count(*) FILTER (NOT keyless AND copy_no > 1) AS surplus_copies,
    count(*) FILTER (msm_type <> msm_kind.name) AS type_mismatch,
    count(*) FILTER (ts < start_time OR ts > stop_time) AS outside_lifetime,
    count(*) FILTER (msm_type = 'ping' AND (sent IS NULL OR rcvd IS NULL)) AS missing_counts,
    count(*) FILTER (
        msm_type = 'ping' AND rcvd <> len(list_filter(packets, lambda p: p.rtt IS NOT NULL AND coalesce(p.dup, 0) = 0))
    ) AS count_mismatch
FROM numbered LEFT JOIN msm_catalog USING (msm_id)
GROUP BY fw
