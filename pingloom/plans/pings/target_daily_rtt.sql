-- uses: rtt_samples
SELECT c.dst_name AS target, s.af, DATE '1970-01-01' + floor(ts / 86400)::INT AS utc_day, count(*) AS samples,
    avg(rtt) AS mean_rtt, quantile_cont(rtt, 0.1) AS p10, quantile_cont(rtt, 0.5) AS p50, quantile_cont(rtt, 0.9) AS p90
FROM rtt_samples s LEFT JOIN msm_catalog c USING (msm_id)
WHERE ts IS NOT NULL
GROUP BY 1, 2, 3
