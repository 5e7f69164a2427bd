-- uses: link_uses
SELECT from_addr, to_addr, count(*) AS traversals, count(DISTINCT prb_id) AS probes, min(ts) AS first_seen,
    max(ts) AS last_seen, round(median(delay), 4) AS median_delay_ms
FROM link_uses JOIN probe_results USING (result_id)
GROUP BY ALL
