-- uses: hop_replies
WITH traces AS (
    SELECT msm_id, prb_id, ts, max(result_id) AS result_id
    FROM probe_results
    WHERE msm_type = 'traceroute' AND msm_id IS NOT NULL AND prb_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
paired AS (SELECT *, lag(ts) OVER (PARTITION BY msm_id, prb_id ORDER BY ts) AS previous_ts FROM traces),
responders AS (
    SELECT result_id, hop, arg_min(addr, [hop_place, reply_place]) AS addr
    FROM hop_replies
    WHERE addr IS NOT NULL AND hop IS NOT NULL
    GROUP BY ALL
),
differences AS (
    SELECT msm_id, prb_id, ts, previous_ts, hop, addr, lag(addr) OVER same_hop AS earlier_addr
    FROM paired JOIN responders USING (result_id)
    WINDOW same_hop AS (PARTITION BY msm_id, prb_id, hop ORDER BY ts)
    QUALIFY lag(ts) OVER same_hop = previous_ts AND earlier_addr <> addr
)
SELECT msm_id, prb_id, ts, previous_ts, count(*)::INT AS changed_hops, min(hop) AS first_hop,
    arg_min(earlier_addr, hop) AS old_addr, arg_min(addr, hop) AS new_addr
FROM differences
GROUP BY ALL
