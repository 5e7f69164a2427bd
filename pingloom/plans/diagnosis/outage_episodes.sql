-- uses: judged_pings
WITH pings AS (
    SELECT msm_id, prb_id, ts, failed, sent - rcvd AS lost
    FROM judged_pings
    WHERE msm_id IS NOT NULL AND prb_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY msm_id, prb_id, ts ORDER BY result_id DESC) = 1
),
numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER series AS good_so_far, lead(ts) OVER series AS next_ts
    FROM pings
    WINDOW series AS (PARTITION BY msm_id, prb_id ORDER BY ts)
)
SELECT msm_id, prb_id, min(ts) AS start_ts, max(ts) AS last_failed_ts, last(next_ts ORDER BY ts) AS recovered_ts,
    recovered_ts - start_ts AS duration_s, count(*) AS failed_pings, sum(lost)::BIGINT AS packets_lost
FROM numbered
WHERE failed
GROUP BY msm_id, prb_id, good_so_far
