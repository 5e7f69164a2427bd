WITH spaced AS (
    SELECT prb_id, ts, msm_type, ts - lag(ts) OVER (PARTITION BY prb_id ORDER BY ts) > 7200 AS opens
    FROM probe_results
    WHERE prb_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY prb_id ORDER BY ts) AS session_no FROM spaced)
SELECT prb_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS results,
    count(*) FILTER (msm_type = 'ping') AS pings
FROM numbered
GROUP BY prb_id, session_no
