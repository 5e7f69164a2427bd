WITH sent_packets AS (
    SELECT result_id, ttl AS ping_ttl, src_addr, unnest(packets) AS p, generate_subscripts(packets, 1) AS place
    FROM probe_results
    WHERE msm_type = 'ping'
)
SELECT result_id, (place - 1)::INT AS packet_no,
    CASE WHEN isfinite(p.rtt) AND p.rtt >= 0 THEN 'reply' WHEN p.error IS NOT NULL THEN 'error'
        ELSE 'lost' END AS outcome,
    CASE WHEN outcome = 'reply' THEN p.rtt END AS rtt, p.error AS error_text, coalesce(p.dup, 0) <> 0 AS is_duplicate,
    CASE WHEN outcome = 'reply' THEN coalesce(p.ttl, ping_ttl) END AS ttl,
    coalesce(p.srcaddr, src_addr) AS source_address
FROM sent_packets
