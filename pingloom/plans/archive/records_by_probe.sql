-- uses: records
SELECT coalesce(prb_id::VARCHAR, 'NO_PROBE_ID') AS probe_key, count(*) AS records,
    count(DISTINCT msm_id) AS measurements, count(DISTINCT file_name) AS files, min(ts) AS first_ts, max(ts) AS last_ts
FROM records
GROUP BY 1
