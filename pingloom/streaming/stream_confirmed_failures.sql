-- uses: judged_pings, dns_lookups
SELECT result_id, prb_id, msm_id, ts
FROM judged_pings p
WHERE failed
    AND EXISTS (SELECT 1 FROM dns_lookups d WHERE unanswered AND d.prb_id = p.prb_id AND abs(d.ts - p.ts) <= 60)
