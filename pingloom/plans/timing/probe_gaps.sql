-- Every gap between two consecutive measurements of one probe.
SELECT ts - lag(ts) OVER (PARTITION BY prb_id ORDER BY ts) AS gap_s
FROM probe_results
WHERE prb_id IS NOT NULL AND ts IS NOT NULL AND msm_type IN ('ping', 'dns', 'traceroute')
QUALIFY gap_s IS NOT NULL
