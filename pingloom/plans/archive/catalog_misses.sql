-- uses: records
SELECT msm_id, count(*) FILTER (old) AS archived, count(*) FILTER (NOT old) AS downloaded,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT msm_id, ts, true AS old FROM probe_results UNION ALL SELECT msm_id, ts, false FROM records)
ANTI JOIN msm_catalog USING (msm_id)
WHERE msm_id IS NOT NULL
GROUP BY msm_id
