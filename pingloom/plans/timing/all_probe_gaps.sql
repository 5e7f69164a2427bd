WITH neighbours AS (
    SELECT ts, lead(ts) OVER (ORDER BY ts) - ts AS gap_s
    FROM probe_results
    WHERE ts IS NOT NULL AND msm_type IN ('ping', 'dns', 'traceroute')
)
SELECT gap_s, count(*) AS gaps, min(ts) AS first_start,
    sum(count(*)) OVER (ORDER BY gap_s) / sum(count(*)) OVER () AS cdf
FROM neighbours
WHERE gap_s IS NOT NULL
GROUP BY gap_s
