WITH dated AS (
    SELECT *, DATE '1970-01-01' + floor(ts / 86400)::INT AS slice_day
    FROM probe_results
    WHERE msm_id IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799
)
SELECT strftime(slice_day, '%Y/%m/%Y-%m-%d_') || coalesce(c.msm_kind.name, 'unknown') || '.' || msm_id AS file_path,
    msm_id, slice_day, count(*) AS records, count(DISTINCT prb_id) AS probes, min(ts) AS first_ts, max(ts) AS last_ts,
    sum(coalesce(len(packets), if(dns_result IS NOT NULL, 1, len(hops)), 0) + coalesce(len(resultset), 0))::BIGINT
        AS entries
FROM dated LEFT JOIN msm_catalog c USING (msm_id)
GROUP BY 1, 2, 3
