-- uses: judged_pings, dns_lookups
SELECT p.result_id, p.prb_id, p.ts, count(d.result_id) AS lookups, count(*) FILTER (d.unanswered) AS unanswered
FROM judged_pings p LEFT JOIN dns_lookups d ON d.prb_id = p.prb_id AND d.ts BETWEEN p.ts - 300 AND p.ts + 300
WHERE failed AND p.prb_id IS NOT NULL AND p.ts IS NOT NULL
GROUP BY 1, 2, 3
