-- uses: records
SELECT DATE '1970-01-01' + floor(ts / 86400)::INT AS utc_day, msm_type, msm_id, count(*) AS records,
    count(DISTINCT prb_id) AS probes, max(ts) AS last_ts
FROM records
GROUP BY 1, 2, 3
