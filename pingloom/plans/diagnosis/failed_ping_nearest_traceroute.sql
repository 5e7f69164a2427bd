-- uses: judged_pings, hop_replies
WITH last_answers AS (
    SELECT result_id, addr, hop FROM hop_replies WHERE addr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY hop_place DESC, reply_place DESC) = 1
),
traces AS (SELECT result_id, prb_id, dst_addr, ts FROM probe_results WHERE msm_type = 'traceroute'),
matches AS (
    SELECT p.result_id, t.result_id AS trace_id, t.ts - p.ts AS offset_s
    FROM judged_pings p JOIN traces t USING (prb_id, dst_addr)
    WHERE failed AND offset_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.result_id ORDER BY abs(offset_s), t.ts, trace_id) = 1
)
SELECT p.result_id, trace_id, offset_s, addr AS last_responder, hop AS last_hop
FROM judged_pings p
LEFT JOIN matches m ON m.result_id = p.result_id
LEFT JOIN last_answers a ON a.result_id = trace_id
WHERE failed
